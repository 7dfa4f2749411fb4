"""Descriptive statistics with exact or approximate interpolated quartiles.

Exact quantiles are found without gathering a column in one task: the
(measure, value) rows are range-partitioned across all tasks, each row's
global rank is its partition's offset plus its place in the sorted
partition, and only the rows at the wanted ranks are kept. A random
tie-break spreads a value repeated by a third of the rows over many
partitions. Interpolation between the two neighbouring ranks follows
NumPy's linear rule. The approximate variant reads a reproducible hash
sample of bounded size instead of every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.numbers import zero_if_missing
from regiostat.session import stage_table

# Quartile probabilities of the descriptive summary.
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
# Expected rows per measure read by the approximate quartiles.
APPROX_SAMPLE_ROWS = 200_000
_LOCAL_BITS = (1 << 33) - 1


def long_measures(df: DataFrame, cols: list[str], keys: list[str] | None = None) -> DataFrame:
    """Wide measures -> (keys..., measure, value) rows, null or NaN read as 0."""
    entries = F.array(*[F.struct(F.lit(c).alias("measure"), zero_if_missing(c).alias("value"))
                        for c in cols])
    return df.select(*(keys or []), F.inline(entries))


def exact_quantiles(long_df: DataFrame, probs: dict[str, float], group: str = "measure",
                    value: str = "value") -> DataFrame:
    """Per group, the value at position (n - 1) * q of the sorted values, interpolated.

    Returns (group, name, q) rows. Each value's partition and place in its
    sorted partition are written once to a stage table, so both passes over
    it see the same numbering even if an executor is lost in between. A
    group's running total over its partitions turns places into ranks. The
    places looked up are two per group and probability, few enough to
    broadcast.
    """
    ordered = stage_table(
        long_df.select(group, value).withColumn("__tb", F.rand(17))
        .repartitionByRange(group, value, "__tb")
        .sortWithinPartitions(group, value, "__tb")
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .drop("__tb"), "sorted-values")
    blocks = ordered.groupBy("__pid", group).agg(F.count(F.lit(1)).alias("__c"), F.min("__local").alias("__start"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    ranked = blocks.withColumn("__before", F.coalesce(F.sum("__c").over(before), F.lit(0))).withColumn(
        "__n", F.sum("__c").over(whole))
    pos = (F.col("__n") - 1) * F.col("__q")
    wanted = (ranked.select("*", F.inline(F.array(*[
                  F.struct(F.lit(k).alias("name"), F.lit(float(q)).alias("__q")) for k, q in probs.items()])))
              .select("*", (pos - F.floor(pos)).alias("__t"), F.posexplode(F.array(F.floor(pos), F.ceil(pos))).alias("__side", "__rank"))
              .where((F.col("__rank") >= F.col("__before")) & (F.col("__rank") < F.col("__before") + F.col("__c")))
              .select(group, "name", "__t", "__side", "__pid",
                      (F.col("__start") + F.col("__rank") - F.col("__before")).alias("__local")))
    found = ordered.join(F.broadcast(wanted), [group, "__pid", "__local"]).groupBy(group, "name").agg(
        F.max("__t").alias("t"), F.max(F.when(F.col("__side") == 0, F.col(value))).alias("a"),
        F.max(F.when(F.col("__side") == 1, F.col(value))).alias("b"))
    return found.select(group, "name", F.expr(
        "CAST(IF(t >= 0.5D, b - (b - a) * (1 - t), a + (b - a) * t) AS double)").alias("q"))


def sampled_quantiles(long_df: DataFrame, probs: dict[str, float], key_cols: list[str],
                      sample_rows: int = APPROX_SAMPLE_ROWS, group: str = "measure",
                      value: str = "value") -> DataFrame:
    """Approximate quantiles: an exact discrete quantile over a hash sample.

    A row is in the sample when a hash of its key falls below sample_rows / n,
    so the sample depends only on the data, never on order or partitioning,
    and each group's sample is bounded (about sample_rows rows). The answer
    is always a value of the column; with 200,000 sampled rows its rank is
    within 1% of n with overwhelming probability. Inputs with at most
    sample_rows rows are read whole, which makes the result exact.
    """
    n = long_df.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    u = (F.xxhash64(*key_cols, F.col(group)).bitwiseAND(F.lit((1 << 52) - 1))
         / F.lit(float(1 << 52)))
    sample = (long_df.join(F.broadcast(n), group)
              .where(u < F.lit(float(sample_rows)) / F.col("__n")))
    aggs = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {value})").alias(k)
            for k, q in probs.items()]
    wide = sample.groupBy(group).agg(*aggs)
    return wide.select(group, F.inline(F.array(*[
        F.struct(F.lit(k).alias("name"), F.col(k).cast("double").alias("q")) for k in probs])))


def describe(df: DataFrame, cols: list[str], approximate: bool = False,
             key_cols: list[str] | None = None) -> DataFrame:
    """One row per measure: count, mean, sample std, min, p25, median, p75, max.

    Null or NaN values are read as 0. The (measure, value) rows are written
    once to a stage table, so the upstream plan (the cleaning of the raw
    rows) runs once however many passes follow. The moments are a grouped
    aggregate with partial sums per task; the quartiles come from
    :func:`exact_quantiles` or, when ``approximate``, from
    :func:`sampled_quantiles`. Empty input gives count 0 and nulls.
    """
    spark = df.sparkSession
    long_df = stage_table(long_measures(df, cols, key_cols if approximate else None), "measures")
    moments = long_df.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    if approximate:
        quants = sampled_quantiles(long_df, QUARTILES, key_cols or [])
    else:
        quants = exact_quantiles(long_df, QUARTILES)
    wide_q = quants.groupBy("measure").pivot("name", list(QUARTILES)).agg(F.first("q"))
    names = spark.createDataFrame([(c,) for c in cols], "measure string")
    return (names.join(moments, "measure", "left").join(wide_q, "measure", "left")
            .select("measure", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
                    "p25", "median", "p75", "max"))
