"""Comparisons of every row of one table with every row of another, block by block.

Rows are packed into blocks. A task takes its own blocks one after another
and reads all blocks of the other table in turn, so whatever it adds up for
a row is complete when the last block has passed. No pair of rows and no
partial sum is ever shuffled; a task holds two blocks at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import stage_table

# Rows of a block; the distances between two blocks take 8 bytes for each pair.
BLOCK_ROWS = 2048


def _read(payload: pa.Scalar) -> pa.RecordBatch:
    return next(iter(pa.ipc.open_stream(payload.as_buffer())))


def pack_blocks(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write ``rows`` as blocks (nr, payload) in the order they have within each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nr, waiting = TaskContext.get().partitionId() << 32, None
        for batch in chain(batches, [None]):
            parts = [p for p in (waiting, batch) if p is not None]
            table = pa.Table.from_batches(parts).combine_chunks() if parts else None
            start, waiting = 0, None
            while table is not None and start < table.num_rows:
                part = table.slice(start, block_rows).combine_chunks().to_batches()[0]
                if part.num_rows < block_rows and batch is not None:
                    waiting = part
                    break
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_pydict({"nr": pa.array([nr], pa.int64()), "payload": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                nr, start = nr + 1, start + block_rows

    return stage_table(rows.mapInArrow(pack, "nr long, payload binary"), "blocks")


def against_all(own: DataFrame, others: DataFrame, schema: str,
                fold: Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], pa.RecordBatch]) -> DataFrame:
    """``fold(block, other blocks)`` for each block of ``own``, with all blocks of ``others`` in turn.

    Only blocks are paired, and the other side is one partition that every
    task reads from the written table, so the plan has no shuffle.
    """
    pairs = own.select("nr", F.col("payload").alias("own")).crossJoin(
        others.select(F.col("payload").alias("other")).coalesce(1).hint("shuffle_replicate_nl"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column("nr").to_pylist(), b.column("own"), b.column("other")))
        for _, group in groupby(rows, key=lambda row: row[0]):
            first = next(group)
            yield fold(_read(first[1]), (_read(other) for _, _, other in chain([first], group)))

    return pairs.mapInArrow(run, schema)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
