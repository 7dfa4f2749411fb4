"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long): root is the component's smallest node.

    Alternates two steps until nothing changes. The first links each node's
    larger neighbours to its smallest neighbour, the second links a node and
    its smaller neighbours to the smallest of them. Long chains halve at each
    turn. Every step is a grouped minimum and a join, and is written to the
    shared folder.
    """
    links = stage_table(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("low").alias("a"), "b").distinct()
        lowest = larger.groupBy("b").agg(F.min("a").alias("low"))
        smaller = larger.join(lowest, "b").select(F.explode(F.array(F.struct(F.col("low").alias("a"), F.col("a").alias("b")), F.struct(F.col("low").alias("a"), "b"))).alias("e"))
        links = stage_table(smaller.select("e.*").where("a <> b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionAll(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


class Forest:
    """Joins numbered things; keeps only links that join two groups."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        new = root[a] != root[b]
        if not new.any():
            return
        for x, y in zip(a[new].tolist(), b[new].tolist(), strict=True):
            p, q = x, y
            while root[p] != p:
                root[p] = p = root[root[p]]
            while root[q] != q:
                root[q] = q = root[root[q]]
            if p != q:
                root[max(p, q)] = min(p, q)
                self.links.append((x, y))
        while True:
            above = root[root]
            if (above == root).all():
                break
            root = above
        self.root = root
