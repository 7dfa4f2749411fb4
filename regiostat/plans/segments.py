"""Plans of the segmentation stage: features, scaler, elbow curve, knee,
k-means fit and assignment, labelling of new regions and the projection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.operators import features as feat
from regiostat.operators import kmeans as km
from regiostat.operators.evaluation import centroid_table, nearest_centroids, principal_axes, project
from regiostat.operators.knee import choose_k as choose_k_op
from regiostat.operators.knee import find_knee as find_knee_op
from regiostat.plans.base import (
    clean_regency_table, labelled_regions, materialize, serving_id, store_labels, valid_regency_no,
)
from regiostat.schemas import FEATURES
from regiostat.session import scratch_path
from regiostat.sources.model_io import SegmentModel, load_model, save_model

KEYS = ["province_id", "regency_no"]
SCALED = [feat.scaled_name(f) for f in FEATURES]
# Range of k of the elbow curve, both ends included.
MIN_K, MAX_K = 2, 8
# k when the elbow curve has no knee, and k of the fixed-k fit.
FALLBACK_K = 3
# Regions per province needed to draw a size curve.
MIN_CURVE_POINTS = 3


def standardized_regions(spark: SparkSession, root: str):
    """(clean, scaler, standardized) over all current regions."""
    clean = materialize(clean_regency_table(spark, root))
    scaler = feat.fit_scaler(clean)
    return clean, scaler, feat.standardize(clean, scaler, KEYS)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten-value feature vector of every current region."""
    return feat.assemble_features(clean_regency_table(spark, root), KEYS)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardized features of every current region."""
    return standardized_regions(spark, root)[2]


def segment_scaler(spark: SparkSession, root: str) -> DataFrame:
    """The scaler (feature, position, mean, std, n) of this run's segmentation, saved beside its centroids."""
    seg = segment(materialize(clean_regency_table(spark, root)))
    path = scratch_path(spark, "model")
    seg.model.save(spark, path)
    return spark.read.parquet(f"{path}/scaler")


@dataclass
class Segmentation:
    """The outcome of one segmentation run; ``regions`` has their clean columns, scaled features and cluster_label."""

    scaler: feat.Scaler
    curve: list[tuple[int, float]]
    k: int
    k_source: str
    centers: np.ndarray
    regions: DataFrame

    @property
    def model(self) -> SegmentModel:
        return SegmentModel(self.scaler, list(range(len(self.centers))), self.centers)


def elbow_curve(pts: DataFrame, ks: list[int], n_init: int = km.N_INIT, seed: int = km.SEED):
    """(centres by k, [(k, inertia)]) of the best start for each k, taken to its fixed point.

    A k above the number of distinct points has an inertia of 0.
    """
    best = km.best_per_k(km.fit_candidates(pts, SCALED, ks, n_init=n_init, seed=seed))
    fixed = km.polish_all(pts, SCALED, {k: c.centers for k, c in best.items()})
    return {k: c for k, (c, _) in fixed.items()}, [(k, float(fixed[k][1]) if k in fixed else 0.0) for k in ks]


def segment(clean: DataFrame, override: int | None = None,
            ks: list[int] | None = None, n_init: int = km.N_INIT, seed: int = km.SEED) -> Segmentation:
    """Standardize the clean regions, sweep k, pick the knee (or the override, else 3) and label.

    ``clean`` is read many times, so it should be a written table. Without
    regions there are no centres and no labels.
    """
    spark = clean.sparkSession
    ks = ks or list(range(MIN_K, MAX_K + 1))
    scaler = feat.fit_scaler(clean)
    std = feat.standardize(clean, scaler, clean.columns)
    pts = km.prepare_points(std, SCALED, KEYS)
    found, curve = elbow_curve(pts, ks, n_init, seed)
    knee = find_knee_op(spark.createDataFrame(curve, "k int, inertia double"), "k", "inertia").first()
    if override is not None:
        k, source = int(override), "override"
    elif knee is not None and knee.knee_x is not None:
        k, source = int(knee.knee_x), "knee"
    else:
        k, source = FALLBACK_K, "fallback"
    if k not in found:
        found |= elbow_curve(pts, [k], n_init, seed)[0]
    pts.unpersist()
    centers = km.sort_centers(found.get(k, np.zeros((0, len(SCALED)))))
    return Segmentation(scaler, curve, k, source, centers, std.withColumn("cluster_label", km.nearest_center(SCALED, centers)[0]))


def elbow_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Best-of-ten k-means inertia for each k from 2 to 8."""
    _, _, std = standardized_regions(spark, root)
    pts = km.prepare_points(std, SCALED, KEYS)
    _, curve = elbow_curve(pts, list(range(MIN_K, MAX_K + 1)))
    return spark.createDataFrame(curve, "k int, inertia double")


def size_curves(clean: DataFrame) -> DataFrame:
    """Per province with at least 3 regions: x = rank by cooperatives, y = cooperatives."""
    w_all = Window.partitionBy("province_id")
    w = Window.partitionBy("province_id").orderBy(F.col("jumlah_koperasi").desc(), "regency_no")
    return (clean.select("province_id", "regency_no", "jumlah_koperasi")
            .withColumn("__n", F.count(F.lit(1)).over(w_all))
            .where(F.col("__n") >= MIN_CURVE_POINTS)
            .select("province_id", F.row_number().over(w).cast("long").alias("x"),
                    F.col("jumlah_koperasi").cast("double").alias("y")))


def find_knee(spark: SparkSession, root: str) -> DataFrame:
    """Knee of each province's size curve."""
    knees = find_knee_op(size_curves(clean_regency_table(spark, root)), "x", "y", ["province_id"])
    return knees.select("province_id", "points", F.col("knee_x").cast("long").alias("knee_x"),
                        F.col("knee_y").cast("double").alias("knee_y"))


def choose_k(spark: SparkSession, root: str, override: int | None = None) -> DataFrame:
    """Number of segments per curve: the override, else the knee, else 3."""
    return choose_k_op(find_knee(spark, root), ["province_id"], override, FALLBACK_K)


def _fit_rows(std: DataFrame, centers: np.ndarray) -> DataFrame:
    label, dist = km.nearest_center(SCALED, centers)
    lab = std.select(label.alias("cluster"), (dist * dist).alias("__d2"), *SCALED)
    per = lab.groupBy("cluster").agg(F.array(*[F.avg(c) for c in SCALED]).alias("centroid"),
                                     F.count(F.lit(1)).alias("size"), F.sum("__d2").alias("__w"))
    # k rows: the total over them is a window over the cluster rows only.
    return per.select(F.col("cluster").cast("int"), "centroid", "size",
                      F.sum("__w").over(Window.partitionBy()).alias("inertia"))


def kmeans_fit(spark: SparkSession, root: str, k: int = FALLBACK_K) -> DataFrame:
    """k-means with k = 3, best of ten k-means++ starts; one row per cluster."""
    _, scaler, std = standardized_regions(spark, root)
    pts = km.prepare_points(std, SCALED, KEYS)
    centers = km.sort_centers(elbow_curve(pts, [k])[0].get(k, np.zeros((0, len(SCALED)))))
    SegmentModel(scaler, list(range(len(centers))), centers).save(spark, scratch_path(spark, "model"))
    return _fit_rows(std, centers)


def kmeans_assign(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of the store labels' mean vectors for every current region."""
    _, _, std = standardized_regions(spark, root)
    means = centroid_table(labelled_regions(std, store_labels(spark, root)), SCALED, "cluster_label")
    return nearest_centroids(std, SCALED, means, KEYS)


def segment_regencies(spark: SparkSession, root: str, override: int | None = None) -> DataFrame:
    """Cluster label of every current region, k from the elbow's knee.

    Runs the segmentation stage, which writes the scaled features, the elbow
    curve, the run metadata, the model and the labelled regions, and returns
    the labels read back from what it wrote.
    """
    from regiostat.plans.jobs import write_segmentation

    labelled = write_segmentation(spark, root, scratch_path(spark, "segment"), override)
    return labelled.select(*KEYS, F.col("cluster_label").cast("int"))


def label_new_regencies(spark: SparkSession, root: str) -> DataFrame:
    """Label current regions the store does not hold, from the store's segments.

    The model (scaler of the labelled regions and per-label mean vectors) is
    saved below the checkpoint root and read back before scoring, so new
    rows are scored with the saved model only.
    """
    clean = materialize(clean_regency_table(spark, root))
    labels = store_labels(spark, root)
    train = labelled_regions(clean, labels)
    scaler = feat.fit_scaler(train)
    means = centroid_table(feat.standardize(train, scaler, KEYS + ["cluster_label"]), SCALED, "cluster_label")
    path = scratch_path(spark, "label-model")
    save_model(scaler, means.select(F.col("label").alias("cluster_label"), "centroid"), path)
    scaler, centroids = load_model(spark, path)
    known = clean.where(valid_regency_no()).join(
        labels, serving_id() == F.col("__store_id"), "left_semi")
    new = feat.standardize(clean.join(known.select(*KEYS), KEYS, "left_anti"), scaler, KEYS)
    if centroids.isEmpty():
        return new.select(*KEYS, F.lit(None).cast("int").alias("cluster_label"), F.lit(None).cast("double").alias("distance"))
    return nearest_centroids(new, SCALED, centroids.withColumnRenamed("cluster_label", "label"), KEYS)


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """First two principal components of every current region, with its store label."""
    return projection(*with_store_labels(materialize(clean_regency_table(spark, root)), store_labels(spark, root)))


def with_store_labels(clean: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The standardized regions, and the same with the store's label where it has one."""
    std = feat.standardize(clean, feat.fit_scaler(clean), KEYS)
    return std, std.join(labels, (serving_id() == F.col("__store_id")) & valid_regency_no(), "left")


def projection(std: DataFrame, labelled: DataFrame) -> DataFrame:
    """``labelled`` regions on the two main axes of ``std`` (standardized regions)."""
    mean, axes = principal_axes(std, SCALED, 2)
    return labelled.select(*KEYS, project(SCALED, mean, axes[0]).alias("pca1"), project(SCALED, mean, axes[1]).alias("pca2"),
                           F.col("cluster_label").cast("int"))
