"""Small helpers shared by the operators: size-checked collects and one-row results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result whose size is bounded by design, checking the bound."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """The columns of several one-row frames side by side, as one row.

    Each frame becomes one struct column of a union; a global ``first``
    (ignoring nulls) folds the union into one row. No join is planned, so
    there is no nested-loop or cartesian step, only a tiny aggregate.
    """
    types = [f.select(F.struct(*f.columns).alias("s")).schema["s"].dataType for f in frames]
    parts = []
    for i, f in enumerate(frames):
        parts.append(f.select(*[
            (F.struct(*f.columns) if j == i else F.lit(None).cast(t)).alias(f"__r{j}")
            for j, t in enumerate(types)]))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    folded = union.agg(*[F.first(f"__r{j}", ignorenulls=True).alias(f"__r{j}") for j in range(len(frames))])
    return folded.select(*[f"__r{j}.*" for j in range(len(frames))])
