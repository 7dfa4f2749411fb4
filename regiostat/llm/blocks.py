"""Documents packed into blocks of a few megabytes, and small arrays packed into parcels.

Several operators compare every piece of a text with the rest of the corpus.
Sending one row per piece through a shuffle costs far more than the pieces
themselves, so these operators work block by block: a block asks about its
distinct pieces in a few sorted, compressed arrays (parcels), and the
answers come back as arrays in the same order. A piece that is common in a
block is asked about once, which keeps frequent pieces from piling up.

Blocks are written to the shared folder before use, so that what a block
holds never depends on how a lost task is run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import stage_table

BLOCK_BYTES = 4 << 20
_IPC = pa.ipc.IpcWriteOptions(compression="zstd")


def stage_blocks(rows: DataFrame, text_column: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write ``rows`` as blocks: (block, text_bytes, payload), about ``block_bytes`` of text each.

    The payload is an Arrow stream of the rows with all their columns. A text
    longer than a block is a block of its own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            sizes = np.cumsum(_byte_lengths(batch.column(text_column)))
            start = 0
            while start < batch.num_rows:
                before = int(sizes[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + block_bytes - held, "right")))
                waiting.append(batch.slice(start, stop - start))
                held += int(sizes[stop - 1]) - before
                start = stop
                if held >= block_bytes or start < batch.num_rows:
                    yield _block_row(number, held, waiting)
                    number, waiting, held = number + 1, [], 0
        if waiting:
            yield _block_row(number, held, waiting)

    return stage_table(rows.mapInArrow(pack, "block long, text_bytes long, payload binary"), "blocks")


def _byte_lengths(column: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(column.cast(pa.binary()))
    return pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64)


def _block_row(number: int, size: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(parts).combine_chunks()
    with pa.ipc.new_stream(sink, table.schema, options=_IPC) as writer:
        writer.write_table(table)
    return pa.RecordBatch.from_pydict(
        {"block": pa.array([number], pa.int64()), "text_bytes": pa.array([size], pa.int64()),
         "payload": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def open_block(payload: bytes) -> pa.Table:
    """The rows packed in a block's payload."""
    return pa.ipc.open_stream(payload).read_all().combine_chunks()


def text_bytes(table: pa.Table, text_column: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block as one byte array, and the offset of each text (nulls are empty)."""
    chunks = table.column(text_column).cast(pa.large_binary()).combine_chunks()
    column = chunks if isinstance(chunks, pa.Array) else pa.concat_arrays(chunks.chunks or [pa.array([], pa.large_binary())])
    column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def total_text(blocks: DataFrame) -> int:
    """Bytes of text in all blocks."""
    return blocks.agg(F.sum("text_bytes")).first()[0] or 0


def shrink(values: np.ndarray) -> bytes:
    """Compress an array, byte by byte of its elements, as equal high bytes compress best together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def expand(data: bytes, dtype) -> np.ndarray:
    """The array that :func:`shrink` compressed."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).reshape(-1).view(dtype)


def replies_by_block(blocks: DataFrame, replies: DataFrame) -> DataFrame:
    """Each block with its replies as ``replies``: an array of (bucket, data), by bucket."""
    per_block = replies.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "data"))).alias("replies"))
    return blocks.join(per_block, "block", "left")
