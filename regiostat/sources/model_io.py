"""Saved segmentation models: the scaler table and the centroid table as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from regiostat.operators.features import Scaler


def save_model(scaler: Scaler, centroids: DataFrame, path: str) -> None:
    """Write ``scaler/`` and ``centroids/`` (cluster_label, centroid) below ``path`` (overwriting)."""
    scaler.to_frame(centroids.sparkSession).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    centroids.write.mode("overwrite").parquet(f"{path}/centroids")


def load_model(spark: SparkSession, path: str) -> tuple[Scaler, DataFrame]:
    """The scaler and the centroid table of a saved model."""
    return Scaler.from_frame(spark.read.parquet(f"{path}/scaler")), spark.read.parquet(f"{path}/centroids")


@dataclass
class SegmentModel:
    """A scaler plus one centroid per label of a k-means run, in the scaler's feature space."""

    scaler: Scaler
    labels: list[int]
    centers: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path`` (overwriting)."""
        rows = [(int(lab), [float(v) for v in c]) for lab, c in zip(self.labels, self.centers)]
        save_model(self.scaler, spark.createDataFrame(rows, "cluster_label int, centroid array<double>").coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        scaler, centroids = load_model(spark, path)
        rows = sorted(centroids.collect(), key=lambda r: r.cluster_label)
        return cls(scaler, [r.cluster_label for r in rows], np.array([r.centroid for r in rows], dtype=np.float64))
