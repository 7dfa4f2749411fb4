"""Nearest neighbours by inner product from an index of pivot permutations.

A bounded sample of vectors serves as pivots. Every vector is described by
the order of its nearest pivots and posted in the lists of the first few. A
query visits the lists of its own nearest pivots, ranks what it finds there
by the footrule distance of the two orders (how far each of its pivots moved), and
compares the better share with the true measure.

The number of pivots grows with the fourth root of the table's, while a query
visits as many lists as before: it sees a smaller share of a larger table,
where its nearest neighbours are closer and easier to find. Long lists are cut
into parts, and the queries that visit a list into blocks; each part meets
each block in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.session import stage_table

#: The index is fitted on so many distinct vectors for a table of up to PIVOT_ROWS; every vector is indexed.
PIVOTS = 64
PIVOT_ROWS = 2000
ORDERED = 32
POSTED = 8
VISITED = 16
SHARE = 0.8
PART = 20_000
QUERIES = 20_000
GROUP = ["pivot", "part", "block"]


def pivot_count(rows: int) -> int:
    """How many pivots describe a table of ``rows`` vectors."""
    return round(PIVOTS * max(1.0, rows / PIVOT_ROWS) ** 0.25)


def orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots by angle, nearest first."""
    norms = np.maximum(np.linalg.norm(pivots, axis=1), np.finfo(float).tiny)
    return np.argsort(-(vectors @ (pivots / norms[:, None]).T), axis=1, kind="stable")[:, :ORDERED].astype(np.int16)


def places(order: np.ndarray, pivots: int) -> np.ndarray:
    """Where each pivot stands in an order; those beyond its end share the place after it."""
    found = np.full((len(order), pivots), order.shape[1], np.int16)
    np.put_along_axis(found, order.astype(np.int64), np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
    return found


def search_part(query_ids: np.ndarray, queries: np.ndarray, query_orders: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                vector_orders: np.ndarray, pivot: int, pivots: int, k: int) -> tuple[list, list, list]:
    """The best ``k`` of a part of one pivot's list for each query that visits it."""
    posted = np.zeros((len(ids), pivots), bool)
    np.put_along_axis(posted, vector_orders[:, :POSTED].astype(np.int64), True, axis=1)
    theirs = places(vector_orders, pivots).T.copy()
    out: tuple[list, list, list] = ([], [], [])
    for i, own in enumerate(query_ids):
        # A vector found in several lists is looked at in the first of them only.
        earlier = query_orders[i, :int(np.flatnonzero(query_orders[i] == pivot)[0])]
        found = np.flatnonzero(~posted[:, earlier].any(axis=1) & (ids != own))
        if not len(found):
            continue
        footrule = np.zeros(len(ids), np.int16)
        for place, p in enumerate(query_orders[i]):
            footrule += np.abs(theirs[p] - np.int16(place))
        keep = max(k, int(np.ceil(SHARE * len(found))))
        if keep < len(found):
            limit = np.partition(footrule[found], keep - 1)[keep - 1]
            found = found[footrule[found] <= limit]
        # Row by row, so that equal vectors get equal scores.
        scores = np.einsum("ij,j->i", vectors[found], queries[i])
        if k < len(found):
            near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            found, scores = found[near], scores[near]
        best = np.lexsort((ids[found], -scores))[:k]
        out[0].extend([own] * len(best))
        out[1].extend(ids[found[best]].tolist())
        out[2].extend(scores[best].tolist())
    return out


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: no null or non-finite parts, not all zero, of the most common length.

    An id stands for one vector; if rows repeat it, the smallest in array order counts. Rows without id drop out.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")
    found = stage_table(rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    length = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (length["n"] if length else 0))


def _pieces(rows: DataFrame, size: int) -> Column:
    """Into how many pieces of about ``size`` rows the rows of a pivot are cut; 1 for a pivot without rows."""
    # One row per pivot.
    counts = {r["pivot"]: -(-r["count"] // size) for r in rows.groupBy("pivot").count().collect()} or {0: 1}
    known = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.col("pivot").cast("int")), F.lit(1)).cast("int")


def meeting_groups(told: DataFrame, is_query: str) -> tuple[DataFrame, DataFrame]:
    """Queries and posted vectors with the groups (``GROUP``) in which they meet, each pair once for a pivot."""
    asked = told.where(is_query).select("*", F.explode(F.slice("nearest", 1, VISITED)).alias("pivot"))
    posts = told.select("*", F.explode(F.slice("nearest", 1, POSTED)).alias("pivot"))
    parts, blocks = _pieces(posts, PART), _pieces(asked, QUERIES)
    one = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    return (asked.select("*", one(blocks).alias("block"), every(parts).alias("part")),
            posts.select("*", one(parts).alias("part"), every(blocks).alias("block")))


def nearest(table: DataFrame, is_query: str, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner product found for each query.

    ``is_query`` is an SQL condition on ``id``. A query is no candidate of
    its own; ties go to the smaller id. With up to ``k`` candidates a query
    gets all that share a list with it. See :func:`usable_vectors` for rows
    that take no part. The search is approximate.
    """
    vectors = usable_vectors(table, id_column, vector_column)
    sample = vectors.groupBy(F.xxhash64("vector").alias("place")).agg(F.min("vector").alias("vector")).orderBy("place").limit(pivot_count(vectors.count()))
    pivots = np.array([r["vector"] for r in sample.collect()], float)
    count = len(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(orders(values, pivots).tolist(), pa.list_(pa.int16()))], ["id", "vector", "nearest"])

    told = stage_table(vectors.mapInArrow(describe, "id long, vector array<double>, nearest array<smallint>"), "permutations")
    asked, posts = meeting_groups(told, is_query)

    def search(queries: pa.Table, listed: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if queries.num_rows and listed.num_rows:
            def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                ids = table["id"].to_numpy()
                return ids, *[table[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("vector", "nearest")]
            found = search_part(*arrays(queries), *arrays(listed), queries["pivot"][0].as_py(), count, k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    pairs = asked.groupBy(*GROUP).cogroup(posts.groupBy(*GROUP)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
