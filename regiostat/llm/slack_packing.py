"""Pack token pieces into sequences of a fixed length, leaving least room unused.

Sequences are filled one after another. Each takes the longest piece left
and then the combination of other lengths that fills the rest best: a set
of bits says which totals the available lengths can reach, and the fullest
is taken (minimum bin slack). Only lengths matter for this, so it works on
how many pieces there are of each length, at most one number per length.
A combination is used as often as its pieces last, so there are no more
combinations than lengths. Pieces then look up their places by their number
among the pieces of their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.llm.bpe import WORDS, Vocabulary, tokenizer_file
from regiostat.session import stage_table

END_ID = 2


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, longer ones first among equals."""
    inside = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        steps.append((length, reached))
        left, many = min(counts[length], room // length), 1
        while left:
            many = min(many, left)
            reached |= reached << (many * length) & inside
            left, many = left - many, many * 2
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, dict[int, int]]], int]:
    """Combinations as (how many sequences, pieces by length), and the number of sequences."""
    counts, plan, sequences = {k: v for k, v in counts.items() if v}, [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        taken = fullest(rest, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in taken.items())
        plan.append((times, taken))
        sequences += times
        counts = {x: left for x, n in counts.items() if (left := n - times * taken.get(x, 0))}
    return plan, sequences


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """Per length, rows of (first number, first sequence, pieces in a sequence, first offset)."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    given: dict[int, int] = {}
    sequence = 0
    for times, taken in plan:
        offset = 0
        for length in sorted(taken, reverse=True):
            rows.setdefault(length, []).append((given.get(length, 0), sequence, taken[length], offset))
            given[length] = given.get(length, 0) + times * taken[length]
            offset += length * taken[length]
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 1024, length_column: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences without gaps, of ``capacity`` at most.

    Every row is a piece, repeated rows too. Lengths that are null, below 1
    or above ``capacity`` can't be placed and get nulls. Input columns of the
    added names are replaced.
    """
    pieces = pieces.select(*[f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset", "__task", "__nth")])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def lengths(batch: pa.RecordBatch) -> np.ndarray:
        found = batch.column(length_column).cast(pa.int64()).fill_null(0).to_numpy()
        return np.where((found < 1) | (found > capacity), 0, found)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            size = lengths(batch)
            order = np.argsort(size, kind="stable")
            many = np.bincount(size, minlength=capacity + 1)
            nth = np.empty(len(size), np.int64)
            nth[order] = np.arange(len(size)) - np.repeat(np.cumsum(many) - many, many) + seen[size[order]]
            seen += many
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(size), task), pa.int64()), pa.array(nth)],
                                             [*batch.schema.names, "__task", "__nth"])

    numbered = stage_table(pieces.mapInArrow(number, f"{fields}, __task long, __nth long"), "pieces")
    per_task = numbered.groupBy("__task", F.col(length_column).alias("__length")).agg(F.max("__nth").alias("__last"))
    before = F.coalesce(F.sum(F.col("__last") + 1).over(Window.partitionBy("__length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stage_table(per_task.where(F.col("__length").between(1, capacity)).withColumn("__before", before), "piece-counts")
    # One row per length up to the capacity.
    counts = {int(r[0]): int(r[1]) for r in starts.groupBy("__length").agg(F.sum(F.col("__last") + 1)).collect()}
    places = _places(plan_sequences(counts, capacity)[0])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, nth = lengths(batch), batch.column("__nth").to_numpy()
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for length in np.unique(size[size > 0]).tolist():
                own = np.flatnonzero(size == length)
                first, begin, many, at = places[length][np.searchsorted(places[length][:, 0], nth[own], "right") - 1].T
                sequence[own] = begin + (nth[own] - first) // many
                offset[own] = at + (nth[own] - first) % many * length
            names = [n for n in batch.schema.names if n != "__nth"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(sequence, mask=size == 0), pa.array(offset, mask=size == 0)],
                                             [*names, "sequence_id", "offset"])

    found = numbered.join(starts.drop("__last"), (numbered["__task"] == starts["__task"]) & (numbered[length_column] == starts["__length"]), "left")
    columns = [numbered[c] for c in pieces.columns]
    return found.select(*columns, (F.col("__nth") + F.coalesce("__before", F.lit(0))).alias("__nth")).mapInArrow(place, f"{fields}, sequence_id long, offset long")


class RankEncoder:
    """Whole texts to ids (little-endian, 4 bytes each) with tiktoken, on a tokenizer file's vocabulary."""

    wide = re.compile(r"\s\s")
    # The library's pattern can't take white space of any length; its own match for such a run leaves the last character.
    long_run = regex.compile(r"\p{White_Space}{1000,}")

    def __init__(self, vocabulary: Vocabulary):
        merged = [whole for _, _, whole in vocabulary.merges]
        if merged != sorted(merged):
            raise ValueError("the ids must follow the order of the merges")
        ranks = {b: i for i, b in vocabulary.bytes_of.items()}
        # Looking ahead only matters where white space is wider than one character, and takes time.
        self.any_text, self.plain = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                                     for name, pattern in (("any", WORDS), ("plain", WORDS.replace(r"\s+(?!\S)|", ""))))
        self.special, self.special_pattern = vocabulary.special, vocabulary.special_pattern

    def encode(self, text: str) -> bytes:
        if self.special_pattern and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return b"".join([self.special[p].to_bytes(4, "little") if i % 2 else self.encode(p) for i, p in enumerate(parts)])
        return self.encode_ordinary(text)

    def encode_ordinary(self, text: str) -> bytes:
        """The ids of a text in which special tokens are text like any other."""
        if not self.wide.search(text):
            return np.array(self.plain.encode_ordinary(text), "<u4").tobytes()
        ids, start = [], 0
        for run in self.long_run.finditer(text):
            stop = run.end() - (run.end() < len(text))
            ids += self.any_text.encode_ordinary(text[start:run.start()])
            ids += self.any_text._encode_single_piece(text[run.start():stop].encode())
            start = stop
        return np.array(ids + self.any_text.encode_ordinary(text[start:]), "<u4").tobytes()


@lru_cache(maxsize=2)
def rank_encoder(tokenizer: str) -> RankEncoder:
    """The encoder for a tokenizer file's content; a process builds it once."""
    return RankEncoder(Vocabulary(tokenizer))


def token_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", capacity: int = 1024,
                 end_id: int = END_ID, tokenizer_path: str | None = None) -> DataFrame:
    """The whole tokenised texts as pieces: (id, piece, start, length, ids).

    Each text's ids are followed by ``end_id``; a null text is only that.
    Texts of up to ``capacity`` tokens are one piece. Longer ones are cut
    from the end, so only the first piece can be shorter. ``ids`` holds 4
    little-endian bytes an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))
    end = end_id.to_bytes(4, "little")
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, number, start, ids = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    found = encoder.encode(text.as_py() or "") + end
                    total = len(found) // 4
                    edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        rows.append(row)
                        number.append(k)
                        start.append(a)
                        ids.append(found[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                                                  pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_column).alias("__id"), F.col(text_column).alias("__text"))
            .mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary"))
