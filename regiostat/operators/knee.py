"""Kneedle knee detection on decreasing convex curves, one curve per group.

The rule runs as window functions over each curve ordered by x: min-max
scaling, the difference curve d, local maxima from lag/lead, and, for every
point, the threshold of the latest maximum before it (``last`` ignoring
nulls). The knee is the maximum governing the first point whose d falls
below that threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sensitivity S of the threshold d - S * mean step of x.
SENSITIVITY = 1.0
# The difference curve is rounded to this many places (a straight line leaves float noise).
D_PLACES = 12


def find_knee(curves: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """(by..., points, knee_x, knee_y) for decreasing convex curves.

    knee_x and knee_y are null when there is no knee or y is constant.
    """
    by = list(by or [])
    grp = by if by else ["__curve"]
    df = curves if by else curves.withColumn("__curve", F.lit(0))
    whole = Window.partitionBy(*grp)
    scaled = df.select(
        *grp, F.col(x).alias("__x"), F.col(y).cast("double").alias("__y"),
        F.count(F.lit(1)).over(whole).alias("__n"),
        F.min(x).over(whole).alias("__x0"), F.max(x).over(whole).alias("__x1"),
        F.min(y).over(whole).cast("double").alias("__y0"),
        F.max(y).over(whole).cast("double").alias("__y1"))
    xs = F.try_divide(F.col("__x") - F.col("__x0"), F.col("__x1") - F.col("__x0"))
    ys = F.try_divide(F.col("__y") - F.col("__y0"), F.col("__y1") - F.col("__y0"))
    step = F.try_divide(F.lit(SENSITIVITY), F.col("__n") - 1)
    w = Window.partitionBy(*grp).orderBy("__x")
    curve = scaled.withColumn("__d", F.bround(F.lit(1.0) - ys - xs, D_PLACES))
    curve = curve.withColumn("__prev", F.lag("__d").over(w)).withColumn("__next", F.lead("__d").over(w))
    is_max = (F.col("__prev").isNotNull() & F.col("__next").isNotNull()
              & (F.col("__d") >= F.col("__prev")) & (F.col("__d") >= F.col("__next")))
    curve = curve.withColumn("__max", F.when(is_max, F.struct(
        F.col("__x").alias("x"), F.col("__y").alias("y"), (F.col("__d") - step).alias("t"))))
    w_before = Window.partitionBy(*grp).orderBy("__x").rowsBetween(Window.unboundedPreceding, -1)
    curve = curve.withColumn("__gov", F.last("__max", ignorenulls=True).over(w_before))
    hit = F.col("__gov").isNotNull() & (F.col("__d") < F.col("__gov.t"))
    knee = F.min_by(F.when(hit, F.col("__gov")), F.when(hit, F.col("__x")))
    res = curve.groupBy(*grp).agg(
        F.count(F.lit(1)).alias("points"),
        F.first("__y0").alias("__y0"), F.first("__y1").alias("__y1"),
        knee.alias("__knee"))
    constant = F.col("__y0") == F.col("__y1")
    out = res.select(
        *by, "points",
        F.when(~constant, F.col("__knee.x")).alias("knee_x"),
        F.when(~constant, F.col("__knee.y")).alias("knee_y"))
    return out


def choose_k(knees: DataFrame, by: list[str], override: int | None = None,
             fallback: int = 3) -> DataFrame:
    """(by..., k, source): the override, else the knee, else the fallback."""
    if override is not None:
        return knees.select(*by, F.lit(int(override)).cast("long").alias("k"),
                            F.lit("override").alias("source"))
    return knees.select(
        *by, F.coalesce(F.col("knee_x").cast("long"), F.lit(fallback).cast("long")).alias("k"),
        F.when(F.col("knee_x").isNotNull(), F.lit("knee")).otherwise(F.lit("fallback")).alias("source"))
