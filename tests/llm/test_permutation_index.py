import math

import numpy as np

from regiostat.llm import permutation_index
from regiostat.llm.permutation_index import nearest


def brute_force(ids, vectors, queries, k):
    out = {}
    for q in queries:
        scores = (vectors * vectors[ids == q][0]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(10, 32))
    vectors = (centres[rng.integers(0, 10, 3000)] * 0.6 + rng.normal(size=(3000, 32))).astype(np.float32).astype(float)
    vectors[2000:2300] = vectors[0]  # many copies of one vector
    ids = np.arange(3000) * 5
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<float>")
    found = nearest(table, "id % 100 = 0").collect()
    exact = brute_force(ids, vectors, [i for i in ids if i % 100 == 0], 20)
    rows = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        rows.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert rows.keys() == exact.keys()
    hits = 0
    for q, got in rows.items():
        assert [g[0] for g in got] == list(range(1, 21)) and q not in {g[1] for g in got}
        assert [(-s, i) for _, i, s in got] == sorted((-s, i) for _, i, s in got)
        for _, i, s in got:
            assert math.isclose(s, float(vectors[i // 5] @ vectors[q // 5]), abs_tol=1e-9)
        hits += len({g[1] for g in got} & {i for i, _ in exact[q]})
    assert hits / (20 * len(exact)) >= 0.9


def test_recall_on_small_sets_without_clusters(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(500, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids = np.arange(500)
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    exact = brute_force(ids, vectors, [i for i in ids if i % 5 == 0], 20)
    found = {(r.query_id, r.vec_id) for r in nearest(table, "id % 5 = 0").collect()}
    assert sum((q, i) in found for q, best in exact.items() for i, _ in best) >= 0.9 * 20 * len(exact)


def test_larger_tables_have_more_pivots():
    assert [permutation_index.pivot_count(n) for n in (0, 2000, 32_000, 512_000)] == [64, 64, 128, 256]


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]),
            (None, [1.0, 1.0]), (7, [1.0]), (1, [0.5, 0.5]), (8, []), (9, [0.5, 0.5])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    assert [tuple(r) for r in nearest(table, "id % 3 = 0").orderBy("query_id", "rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 9, 0.5), (9, 1, 0, 0.5), (9, 2, 1, 0.5)]
    assert nearest(table.limit(0), "true").count() == 0


def test_groups_of_a_hot_pivot_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "PART", 200)
    monkeypatch.setattr(permutation_index, "QUERIES", 50)
    told = spark.range(1000).selectExpr("id", "array(1D) AS vector", "array(3S) AS nearest")
    asked, posts = permutation_index.meeting_groups(told, "id % 2 = 0")
    group = permutation_index.GROUP
    assert asked.groupBy(*group).count().agg({"count": "max"}).first()[0] < 100
    assert posts.groupBy(*group).count().agg({"count": "max"}).first()[0] < 300
    pairs = asked.select(*group, "id").join(posts.select(*group, posts["id"].alias("other")), group)
    assert pairs.count() == pairs.select("id", "other").distinct().count() == 500 * 1000
