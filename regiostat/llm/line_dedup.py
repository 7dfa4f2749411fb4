"""Delete runs of lines that an earlier document, or an earlier place, already has.

A run counts by its length: it has ``min_lines`` lines, or ``min_bytes``
bytes, so one long line or a passage of two is a run as well. Short lines
that only recur by themselves ("Yes.") are ordinary text and stay.

Maximal repeated runs are found by their shortest parts that count. Each line
begins one such part and ends another; which lines they take depends on the
lines alone, so equal runs have equal parts. Every line of a run that counts
lies in a part inside the run: in the part that ends with it or, if the run's
beginning up to the line is too short to count, in the one that begins the
run. Deleting all parts that are later copies therefore deletes the maximal
runs as a whole, and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.blocks import open_block, stage_blocks
from regiostat.session import stage_table

PLACE = ["block", "row", "nth"]


def _with_words(text: str | None) -> list[tuple[int, bytes]]:
    """Lines that hold more than white space, with their places."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return [(i, line) for i, line in enumerate(data.split(b"\n")) if line and not line.isspace()]


def shortest_runs(lines: list[bytes], min_lines: int, min_bytes: int) -> list[tuple[int, int]]:
    """(first line, number of lines) of the shortest runs that count, from every line on and up to every line."""
    ends = [0, *accumulate(len(line.strip()) for line in lines)]
    counts = lambda first, end: end - first >= min_lines or ends[end] - ends[first] >= min_bytes
    found, first, end = set(), 0, 0
    for first in range(len(lines)):
        end = max(end, first + 1)
        while end < len(lines) and not counts(first, end):
            end += 1
        if not counts(first, end):
            break
        found.add((first, end - first))
    first = 0
    for end in range(1, len(lines) + 1):
        while first + 1 < end and counts(first + 1, end):
            first += 1
        if counts(first, end):
            found.add((first, end - first))
    return sorted(found)


def later_copies(runs: DataFrame) -> DataFrame:
    """(block, row, nth, size) of the runs that are later copies.

    ``runs`` has (id, block, row, nth, size, run): ``nth`` is the first of
    ``size`` lines of a text, ``run`` stands for their content and ``id``
    orders texts. A run that overlaps its own first copy is none.
    """
    order = F.struct(F.col("id").isNull().alias("last"), F.col("id"), *PLACE)
    first = runs.groupBy("run").agg(F.min(order).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same_text = (F.col("first.block") == F.col("block")) & (F.col("first.row") == F.col("row"))
    return runs.join(first, "run").where(~same_text | (F.col("nth") >= F.col("first.nth") + F.col("size"))).select(*PLACE, "size")


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_lines: int = 3, min_bytes: int = 50) -> DataFrame:
    """``docs`` without the later copies of runs of at least ``min_lines`` lines or ``min_bytes`` bytes.

    Lines end at a line feed and are compared whole; lines of white space
    only are passed over and stay. White space around a line adds no bytes. The copy in the smallest id stays (null
    ids last), within a text the first. Adds ``n_lines`` (lines with words),
    ``n_removed_lines`` and ``n_removed_runs``, replacing input columns of
    those names. A null text has no lines and stays null. Rows that repeat an
    id count as separate texts.
    """
    added = ["n_lines", "n_removed_lines", "n_removed_runs"]
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c not in added])
    blocks = stage_blocks(docs, text_column)

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch["block"].to_pylist(), batch["payload"], strict=True):
                table = open_block(payload.as_buffer())
                ids, rows, nths, sizes, names = [], [], [], [], []
                for row, (key, text) in enumerate(zip(table[id_column].to_pylist(), table[text_column], strict=True)):
                    lines = [line for _, line in _with_words(text.as_py())]
                    digests = [xxhash.xxh3_128_digest(line) for line in lines]
                    found = shortest_runs(lines, min_lines, min_bytes)
                    ids += [key] * len(found)
                    rows += [row] * len(found)
                    nths += [nth for nth, _ in found]
                    sizes += [size for _, size in found]
                    names += [xxhash.xxh3_128_digest(b"".join(digests[nth:nth + size])) for nth, size in found]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([number] * len(ids), pa.int64()), pa.array(rows, pa.int32()),
                                                  pa.array(nths, pa.int32()), pa.array(sizes, pa.int32()), pa.array(names, pa.binary())], ["id", *PLACE, "size", "run"])

    runs = blocks.select("block", "payload").mapInArrow(list_runs, "id long, block long, row int, nth int, size int, run binary")
    copies = later_copies(stage_table(runs, "line-runs"))
    per_block = copies.groupBy("block").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("row", "nth", "size")])

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, *runs in zip(batch["payload"], batch["rows"], batch["nths"], batch["sizes"], strict=True):
                copied: dict[int, set[int]] = {}
                for row, nth, size in zip(*[r.as_py() or [] for r in runs], strict=True):
                    copied.setdefault(row, set()).update(range(nth, nth + size))
                table = open_block(payload.as_buffer())
                texts, counts = [], []
                for row, text in enumerate(table[text_column].to_pylist()):
                    lines, gone = _with_words(text), copied.get(row, set())
                    counts.append((len(lines), len(gone), sum(n - 1 not in gone for n in gone)))
                    if gone:
                        places = {lines[n][0] for n in gone}
                        text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in places])
                    texts.append(text)
                table = table.set_column(table.column_names.index(text_column), text_column, pa.array(texts, pa.string()))
                for k, name in enumerate(added):
                    table = table.append_column(name, pa.array([c[k] for c in counts], pa.int64()))
                yield from table.to_batches(max_chunksize=2000)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{c} long" for c in added])
    return blocks.join(per_block, "block", "left").select("payload", "rows", "nths", "sizes").mapInArrow(delete, schema)
