"""Feature vectors and their standardisation (population mean and std)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.numbers import zero_if_missing
from regiostat.schemas import FEATURES

SCALER_TYPE = "StandardScaler"


def assemble_features(df: DataFrame, keys: list[str], cols: list[str] = FEATURES,
                      out: str = "features") -> DataFrame:
    """(keys..., features array<double>) with null or NaN read as 0."""
    return df.select(*keys, F.array(*[zero_if_missing(c) for c in cols]).alias(out))


@dataclass
class Scaler:
    """Per-feature population mean and standard deviation, fitted on n rows."""

    features: list[str]
    means: list[float]
    stds: list[float]
    n: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, float(m) if m is not None else None, float(s) if s is not None else None,
                 int(self.n)) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.stds))]
        return spark.createDataFrame(
            rows, "feature string, position int, mean double, std double, n bigint")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r.position)
        n = rows[0].n if rows else 0
        return cls([r.feature for r in rows], [r.mean for r in rows], [r.std for r in rows], n)


def fit_scaler(df: DataFrame, cols: list[str] = FEATURES) -> Scaler:
    """Fit the scaler with one global aggregate; only 2 * len(cols) numbers reach the driver."""
    vals = {c: zero_if_missing(c) for c in cols}
    row = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.avg(v).alias(f"m_{i}") for i, v in enumerate(vals.values())],
                 *[F.stddev_pop(v).alias(f"s_{i}") for i, v in enumerate(vals.values())]).first()
    return Scaler(list(cols), [row[f"m_{i}"] for i in range(len(cols))],
                  [row[f"s_{i}"] for i in range(len(cols))], int(row["__n"]))


def scaled_name(feature: str) -> str:
    return f"scaled_{feature}"


def standardize(df: DataFrame, scaler: Scaler, keys: list[str]) -> DataFrame:
    """(keys..., scaled_<f>...) with (x - mean) / std; a feature with std 0 gives 0."""
    cols = []
    for f, m, s in zip(scaler.features, scaler.means, scaler.stds):
        x = zero_if_missing(f)
        if s is None or m is None or s == 0.0:
            cols.append(F.lit(0.0).alias(scaled_name(f)))
        else:
            cols.append(((x - F.lit(float(m))) / F.lit(float(s))).alias(scaled_name(f)))
    return df.select(*keys, *cols)
