import numpy as np
import pytest

from regiostat.operators.stats import describe, exact_quantiles, long_measures, sampled_quantiles


def test_describe_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "a double")
    r = describe(df, ["a"]).first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert r["std"] == pytest.approx(4.0825, abs=1e-4)
    assert (r["min"], r["p25"], r["median"], r["p75"], r["max"]) == (1.0, 1.75, 2.5, 4.75, 10.0)


def test_describe_empty_and_single(spark):
    empty = spark.createDataFrame([], "a double")
    r = describe(empty, ["a"]).first()
    assert r["count"] == 0 and r["mean"] is None and r["p25"] is None
    one = spark.createDataFrame([(5.0,)], "a double")
    r = describe(one, ["a"]).first()
    assert r["std"] is None and r["median"] == 5.0


def test_exact_quantiles_match_numpy_with_hot_values(spark):
    rng = np.random.default_rng(7)
    # A third of the rows share one value, the rest are spread: the skewed case.
    values = np.concatenate([np.zeros(700), rng.normal(50, 20, 1400).round(1)])
    rng.shuffle(values)
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in values], "a double, b double")
    probs = {"p10": 0.1, "p25": 0.25, "median": 0.5, "p75": 0.75, "p99": 0.99}
    got = {(r.measure, r.name): r.q for r in exact_quantiles(long_measures(df, ["a", "b"]), probs).collect()}
    for name, q in probs.items():
        assert got[("a", name)] == pytest.approx(np.percentile(values, q * 100))
        assert got[("b", name)] == pytest.approx(np.percentile(values * 2, q * 100))


def test_exact_quantiles_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(float(i % 97),) for i in range(3000)], "a double")
    probs = {"p25": 0.25, "median": 0.5}
    a = sorted(exact_quantiles(long_measures(df.repartition(1), ["a"]), probs).collect())
    b = sorted(exact_quantiles(long_measures(df.repartition(13), ["a"]), probs).collect())
    assert a == b


def test_sampled_quantiles_default_reads_small_inputs_whole(spark):
    n = 5000
    rows = [(i, float((i * 7919) % n)) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, a double")
    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    got = {r.name: r.q for r in sampled_quantiles(long_measures(df, ["a"], ["k"]), probs, ["k"]).collect()}
    values = np.sort([r[1] for r in rows])
    for name, q in probs.items():
        rank = np.searchsorted(values, got[name])
        assert abs(rank - q * n) <= 1


def test_sampled_quantiles_small_sample_is_reproducible(spark):
    n = 5000
    rows = [(i, float((i * 7919) % n)) for i in range(n)]
    df = spark.createDataFrame(rows, "k long, a double")
    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    long_df = long_measures(df, ["a"], ["k"])
    got = {r.name: r.q for r in sampled_quantiles(long_df, probs, ["k"], sample_rows=1000).collect()}
    values = np.sort([r[1] for r in rows])
    for name, q in probs.items():
        assert got[name] in set(values)
        sigma = n * np.sqrt(q * (1 - q) / 1000)
        assert abs(np.searchsorted(values, got[name]) - q * n) <= 5 * sigma
    again = {r.name: r.q for r in sampled_quantiles(long_df.repartition(7), probs, ["k"],
                                                    sample_rows=1000).collect()}
    assert again == got
