import numpy as np
import pytest

from regiostat.operators import kmeans as km


def _points(spark, x):
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    cols = [f"f{j}" for j in range(x.shape[1])]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols)), cols


def _inertia(x, centers):
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    return d.min(1).sum(), d.argmin(1)


def test_candidates_converge_and_best_per_k(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(c, 0.3, (50, 2)) for c in ([0, 0], [5, 5], [0, 6])])
    df, cols = _points(spark, x)
    pts = km.prepare_points(df, cols, ["id"])
    cands = km.fit_candidates(pts, cols, [2, 3, 4], n_init=4, seed=1)
    assert all(c.state == "done" for c in cands)
    for c in cands:
        # The recorded inertia is the cost of the final centres.
        assert c.inertia == pytest.approx(_inertia(x, c.centers)[0], rel=1e-9)
    best = km.best_per_k(cands)
    assert best[2].inertia > best[3].inertia > best[4].inertia
    # Three well separated blobs: the best k=3 run finds them.
    assert best[3].inertia < 3 * 150 * 0.3 ** 2 * 2


def test_polish_reaches_a_fixed_point_and_labels_follow_sorted_centres(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 3))
    df, cols = _points(spark, x)
    pts = km.prepare_points(df, cols, ["id"])
    start = km.best_per_k(km.fit_candidates(pts, cols, [3], n_init=3, seed=7))[3].centers
    centers = km.sort_centers(km.polish(pts, cols, start))
    assert [tuple(c) for c in centers] == sorted(tuple(c) for c in centers)
    _, labels = _inertia(x, centers)
    for j in range(3):
        assert (labels == j).any()
        assert centers[j] == pytest.approx(x[labels == j].mean(0), abs=1e-9)
    label, dist = km.nearest_center(cols, centers)
    got = df.select("id", label.alias("l"), dist.alias("d")).orderBy("id").collect()
    assert [r.l for r in got] == list(labels)
    assert [r.d for r in got] == pytest.approx(np.sqrt(((x - centers[labels]) ** 2).sum(1)))


def test_ties_go_to_the_lower_label(spark):
    df = spark.createDataFrame([(0, 1.0)], "id long, f0 double")
    label, _ = km.nearest_center(["f0"], np.array([[0.0], [2.0]]))
    assert df.select(label.alias("l")).first().l == 0


def test_seeding_is_reproducible(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(80, 2))
    df, cols = _points(spark, x)
    pts = km.prepare_points(df, cols, ["id"])
    a = km.fit_candidates(pts, cols, [3], n_init=2, seed=9)
    b = km.fit_candidates(km.prepare_points(df.repartition(5), cols, ["id"]), cols, [3], n_init=2, seed=9)
    for ca, cb in zip(a, b):
        assert ca.centers == pytest.approx(cb.centers)


def test_fewer_distinct_points_than_clusters(spark):
    x = np.array([[0.0, 1.0], [3.0, 1.0], [0.0, 1.0], [3.0, 1.0], [0.0, 1.0]])
    df, cols = _points(spark, x)
    best = km.best_per_k(km.fit_candidates(km.prepare_points(df, cols, ["id"]), cols, [1, 2, 4], n_init=2))
    assert best[1].inertia > 0
    for k in (2, 4):
        assert best[k].inertia == 0
        assert km.sort_centers(best[k].centers).tolist() == [[0.0, 1.0], [3.0, 1.0]]


def test_far_points_of_a_large_table_get_centres(spark):
    # Three points far out among 60,000: distance-weighted starts over all points find them.
    df = spark.range(60_000).selectExpr("id", "CASE WHEN id IN (7, 30001, 59990) THEN 1e6 ELSE id % 10 END AS f0")
    best = km.best_per_k(km.fit_candidates(km.prepare_points(df, ["f0"], ["id"]), ["f0"], [2], n_init=2))
    assert km.sort_centers(best[2].centers)[1].tolist() == [1e6]
