"""SimHash near-duplicates: fingerprints a few bits apart, found on a grid of bit counts.

A fingerprint is cut into pairs of bits, and each pair is replaced by how
many of its bits are set. The Manhattan distance of two such count vectors
never exceeds the number of differing bits, so fingerprints within ``d``
bits are within distance ``d`` there. The vector is cut into ``d + 3``
blocks. A distance of ``d`` touches ``d`` blocks at most, which leaves three
equal: every choice of three blocks is a grid, and points meet in the cells
of these grids. Inside a cell the distance is tested first on the counts and
then on the bits.

Equal fingerprints are joined before, and a cell passes on only the links
that join its groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.bpe import with_column
from regiostat.llm.components import Forest, connected_components
from regiostat.session import stage_table

SEED = 42
# Cells above this size are compared tile by tile, in tasks of their own.
TILE = 8192
_EVEN = 0x5555555555555555


def fingerprint(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # both know ASCII only
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*[found[i:] for i in range(words)], strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def _counts(bits: np.ndarray) -> np.ndarray:
    """Set bits of each pair, written as 00, 01 or 11: differing bits then add up to the Manhattan distance."""
    low, high = bits & np.uint64(_EVEN), bits >> np.uint64(1) & np.uint64(_EVEN)
    return (low & high) << np.uint64(1) | low | high


def _grids(distance: int) -> list[int]:
    """For every choice of three blocks, the bits of the count vector that must be equal."""
    blocks = distance + 3
    pairs = [[p for p in range(32) if p * blocks // 32 == b] for b in range(blocks)]
    return [sum(3 << 2 * p for b in three for p in pairs[b]) for three in combinations(range(blocks), 3)]


def _near(bits: np.ndarray, cells: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the groups of each cell; equal cells lie together."""
    counts, forest = _counts(bits), Forest(len(bits))
    heads = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    ends = np.append(heads[1:], len(cells)) if len(cells) else heads
    end = np.repeat(ends, ends - heads)
    at = np.arange(len(bits))
    step = 1
    while True:
        at = at[at + step < end[at]]
        if not len(at):
            break
        close = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= distance]
        close = close[np.bitwise_count(bits[close] ^ bits[close + step]) <= distance]
        forest.add(close, close + step)
        step += 1
    links = np.array(forest.links, np.int64).reshape(-1, 2)
    return links[:, 0], links[:, 1]


_LINKS = "a long, b long, cell long, tile int"


def _batch(a, b, cell=None, tile=None) -> pa.RecordBatch:
    missing = pa.nulls(len(a))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), missing.cast(pa.int64()) if b is None else pa.array(b, pa.int64()),
                                       missing.cast(pa.int64()) if cell is None else pa.array(cell, pa.int64()),
                                       missing.cast(pa.int32()) if tile is None else pa.array(tile, pa.int32())], ["a", "b", "cell", "tile"])


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``print`` long), enough to join all within ``distance`` bits."""
    grids = F.array(*[F.struct(F.lit(i).alias("grid"), F.lit(m - (1 << 64) if m >> 63 else m).cast("long").alias("mask")) for i, m in enumerate(_grids(distance))])
    even = F.lit(_EVEN)
    low, high = F.col("print").bitwiseAND(even), F.shiftrightunsigned("print", 1).bitwiseAND(even)
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)
    cells = (prints.select("print", counts.alias("counts"), F.explode(grids).alias("g"))
             .select("print", F.xxhash64("g.grid", F.col("counts").bitwiseAND(F.col("g.mask"))).alias("cell")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, owners, sent = np.empty(0, np.int64), np.empty(0, np.int64), 0
        for batch in batches:
            held = np.concatenate((held, batch.column("print").to_numpy()))
            owners = np.concatenate((owners, batch.column("cell").to_numpy()))
            # The last cell may go on in the next batch.
            last = int(np.searchsorted(owners, owners[-1])) if len(owners) else 0
            if last:
                yield from finish(held[:last], owners[:last], sent)
                held, owners, sent = held[last:], owners[last:], 0
            while len(held) >= 2 * TILE:
                yield _batch(held[:TILE], None, owners[:TILE], np.full(TILE, sent))
                held, owners, sent = held[TILE:], owners[TILE:], sent + 1
        if len(held):
            yield from finish(held, owners, sent)

    def finish(held: np.ndarray, owners: np.ndarray, sent: int) -> Iterator[pa.RecordBatch]:
        if sent:
            # The rest of a cell whose earlier tiles went out already.
            rest = int(np.searchsorted(owners, owners[0], "right"))
            yield _batch(held[:rest], None, owners[:rest], np.full(rest, sent))
            held, owners = held[rest:], owners[rest:]
        if len(held):
            a, b = _near(held.view(np.uint64), owners, distance)
            yield _batch(held[a], held[b])

    found = stage_table(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, _LINKS), "near-prints")
    tiles = found.where("tile IS NOT NULL").select(F.col("a").alias("print"), "cell", "tile")
    last = tiles.groupBy("cell").agg(F.max("tile").alias("last"))
    pairs = tiles.join(last, "cell").select("print", "cell", "tile", F.explode(F.sequence(F.lit(0), "last")).alias("other"))

    def compare(table: pa.Table) -> pa.Table:
        tile = table["tile"].to_numpy()
        bits = table["print"].to_numpy().view(np.uint64)
        parts = [bits[tile == t] for t in np.unique(tile)]
        whole, mine = np.concatenate(parts), parts[0]
        counts, forest = _counts(whole), Forest(len(whole))
        for i in range(len(mine)):
            near = np.flatnonzero(np.bitwise_count(counts ^ counts[i]) <= distance)
            near = near[np.bitwise_count(whole[near] ^ whole[i]) <= distance]
            forest.add(np.full(len(near), i), near)
        links = np.array(forest.links, np.int64).reshape(-1, 2)
        return pa.table({"a": whole.view(np.int64)[links[:, 0]], "b": whole.view(np.int64)[links[:, 1]]})

    split = (pairs.select("print", "cell", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
             .groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long"))
    return found.where("tile IS NULL").select("a", "b").unionAll(split)


def add_fingerprints(docs: DataFrame, text_column: str = "text", words: int = 3) -> DataFrame:
    """``docs`` with ``print``: the SimHash of each whole text as a signed long; a text without words has 0."""
    return with_column(docs, "print", "long", text_column, lambda texts: pa.array([fingerprint(t.as_py() or "", words) for t in texts], pa.int64()))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """(id, print, component_id) for every row: ``component_id`` is the smallest id linked to it, itself included.

    Fingerprints of ``words``-word shingles link at ``distance`` or fewer
    differing bits, and links chain. Rows that repeat an id stay; null ids are
    linked like others but never name a component, which is null if it has
    only such. Null and empty texts have fingerprint 0.
    """
    prints = stage_table(add_fingerprints(docs.select(id_column, text_column), text_column, words).select(id_column, "print"), "prints")
    smallest = stage_table(prints.groupBy("print").agg(F.min(id_column).alias("low")), "distinct-prints")
    roots = stage_table(connected_components(near_fingerprints(smallest.select("print"), distance)), "components")
    linked = smallest.join(roots, F.col("print") == F.col("node"))
    named = roots.join(linked.groupBy("root").agg(F.min("low").alias("component_id")), "root").select(F.col("node").alias("print"), "component_id")
    alone = smallest.join(roots, F.col("print") == F.col("node"), "left_anti").select("print", F.col("low").alias("component_id"))
    return prints.join(named.unionAll(alone), "print").select(id_column, "print", "component_id")
