"""The batch stages of the statistics job, each writing its outputs to a folder.

A stage reads the input tables (or what Spark derives from them) and writes
its products below ``out``; the stage functions return the main product read
back from what was written. ``run_all`` runs the stages in order, and
``python -m regiostat.plans.jobs INPUT OUTPUT`` runs them from the shell.

| Stage | Writes |
|---|---|
| ingest | raw rows per source (partitioned by source_id), source headers |
| clean | clean regions and provinces, quarantined short rows |
| profile | the national profile document, top lists, descriptive statistics |
| segment | standardized features, elbow curve, run metadata, model (scaler and centroids), labelled regions |
| segment_scores | metrics document, cluster profile and sizes, projection of this run's segments |
| evaluate | the same for the segments that the store holds |
| load | the next version of the serving region table, regions without an id |
| interpret | bad replies with reasons, report text, labels JSON, the ai_report row |
| export | seed statements, clean regions as CSV |
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators.cleaning import clean_provinces as clean_provinces_op
from regiostat.operators.cleaning import clean_regencies as clean_regencies_op
from regiostat.operators.evaluation import cluster_table
from regiostat.operators.features import SCALER_TYPE
from regiostat.operators.ingest import first_headers, first_seen
from regiostat.operators.stats import describe
from regiostat.operators.util import combine_single_rows
from regiostat.plans import evaluation as ev
from regiostat.plans.base import clean_regency_table, labelled_regions, materialize, province_geo, regency_geo, store_labels
from regiostat.plans.segments import KEYS, SCALED, Segmentation, projection, segment, with_store_labels
from regiostat.schemas import CLEAN_REGENCY_COLUMNS, MEASURES
from regiostat.sources.html_tables import page_rows
from regiostat.sources.tables import read_table

RAW_ROW_COLUMNS = ["source_id", "scrape_date", "cells", "first_snapshot_id", "first_row_pos"]
RAW_ROW_SCHEMA = ("scrape_date date, cells array<string>, first_fetched_at timestamp, first_snapshot_id long, first_row_pos int, "
                  "source_id long")


def write_clean_regencies(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean regions to ``out/regencies`` and short rows to ``out/regency_rejects``."""
    result = clean_regencies_op(read_table(spark, root, "scraped_regencies"),
                                regency_geo(spark, root), read_table(spark, root, "id_remap"))
    result.rejects.write.mode("overwrite").parquet(f"{out}/regency_rejects")
    result.clean.write.mode("overwrite").parquet(f"{out}/regencies")
    return spark.read.parquet(f"{out}/regencies").select(*CLEAN_REGENCY_COLUMNS)


def write_clean_provinces(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Clean provinces to ``out/provinces`` and short rows to ``out/province_rejects``."""
    result = clean_provinces_op(read_table(spark, root, "scraped_provinces"), province_geo(spark, root))
    result.rejects.write.mode("overwrite").parquet(f"{out}/province_rejects")
    result.clean.write.mode("overwrite").parquet(f"{out}/provinces")
    return spark.read.parquet(f"{out}/provinces")


def write_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Raw rows per source (``out/raw_rows/source_id=...``) and ``out/source_headers``; none if no page has a row."""
    return ingested_rows(spark, root, out).select(*RAW_ROW_COLUMNS)


def ingested_rows(spark: SparkSession, root: str, out: str) -> DataFrame:
    """What :func:`write_ingest` writes, with the time each row was first seen.

    The rows of a source are brought together before writing, or every task
    would add a small file to every source. Large sources are split again.
    """
    rows = materialize(page_rows(read_table(spark, root, "page_snapshots")))
    first_headers(rows).write.mode("overwrite").parquet(f"{out}/source_headers")
    (first_seen(rows).hint("rebalance", "source_id")
     .write.mode("overwrite").partitionBy("source_id").parquet(f"{out}/raw_rows"))
    return spark.read.schema(RAW_ROW_SCHEMA).parquet(f"{out}/raw_rows")


def write_profile(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The profile document (JSON) with top lists and descriptive statistics beside it."""
    from regiostat.plans import profile as prof
    from regiostat.plans.base import clean_province_table

    provinces = materialize(clean_province_table(spark, root))
    regencies = materialize(clean_regency_table(spark, root))
    summary = prof.summary_document(provinces, regencies)
    summary.coalesce(1).write.mode("overwrite").json(f"{out}/profile_metrics")
    prof.top_provinces(provinces).write.mode("overwrite").parquet(f"{out}/top_provinces")
    prof.top_regencies(regencies, "jumlah_koperasi").write.mode("overwrite").parquet(
        f"{out}/top_regencies_koperasi")
    prof.top_regencies(regencies, "nilai_transaksi").write.mode("overwrite").parquet(
        f"{out}/top_regencies_transaksi")
    describe(provinces, MEASURES).write.mode("overwrite").parquet(f"{out}/describe_provinces")
    describe(regencies, MEASURES).write.mode("overwrite").parquet(f"{out}/describe_regencies")
    return spark.read.schema(summary.schema).json(f"{out}/profile_metrics")


def write_segments(seg: Segmentation, out: str) -> DataFrame:
    """Scaled features, elbow curve, run metadata, model and labelled regions of a segmentation."""
    spark = seg.regions.sparkSession
    seg.regions.select(*KEYS, *SCALED).write.mode("overwrite").parquet(f"{out}/scaled_features")
    spark.createDataFrame(seg.curve, "k int, inertia double").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/elbow_curve")
    meta = spark.createDataFrame(
        [(int(seg.scaler.n), seg.scaler.features, int(seg.k), seg.k_source, SCALER_TYPE)],
        "total_samples bigint, feature_columns array<string>, optimal_k int, k_source string, "
        "scaler_type string")
    meta.coalesce(1).write.mode("overwrite").json(f"{out}/run_meta")
    seg.model.save(spark, f"{out}/model")
    seg.regions.drop(*SCALED).write.mode("overwrite").parquet(f"{out}/clustered_regencies")
    return spark.read.parquet(f"{out}/clustered_regencies")


def write_segmentation(spark: SparkSession, root: str, out: str,
                       override: int | None = None) -> DataFrame:
    """Segment the current regions, write what :func:`write_segments` writes, and return the labelled regions."""
    return write_segments(segment(materialize(clean_regency_table(spark, root)), override), out)


def _write_scores(metrics: DataFrame, rows: DataFrame, projected: DataFrame, out: str) -> DataFrame:
    metrics.coalesce(1).write.mode("overwrite").json(f"{out}/clustering_metrics")
    ev.profile(rows).write.mode("overwrite").parquet(f"{out}/cluster_profile")
    ev.sizes(rows).write.mode("overwrite").parquet(f"{out}/cluster_sizes")
    projected.write.mode("overwrite").parquet(f"{out}/pca_projection")
    return rows.sparkSession.read.schema(metrics.schema).json(f"{out}/clustering_metrics")


def write_evaluation(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Metrics document, cluster profile and sizes, and projection of the store's segmentation."""
    clean = materialize(clean_regency_table(spark, root))
    labels = store_labels(spark, root)
    rows = labelled_regions(clean, labels)
    metrics = ev.segment_metrics(ev.standardized_labelled(rows))
    return _write_scores(metrics, rows, projection(*with_store_labels(clean, labels)), out)


def write_segment_scores(seg: Segmentation, out: str) -> DataFrame:
    """The same products for a segmentation just made, with the labelled regions and the curve behind its k.

    Scores, centroids and the number of clusters come from one set of sums
    over the labelled regions. There are few centroids: one for each k-means centre.
    """
    spark = seg.regions.sparkSession
    seg.regions.write.mode("overwrite").parquet(f"{out}/clustered_regencies")
    rows = spark.read.parquet(f"{out}/clustered_regencies")
    clusters = cluster_table(rows, SCALED, "cluster_label")
    centroids = F.array_sort(F.collect_list(F.struct("label", "centroid")))
    curve = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(inertia).alias("inertia")) for k, inertia in seg.curve])
    metrics = combine_single_rows(ev.metrics_row(rows, clusters), clusters.table.agg(F.transform(centroids, lambda c: c["centroid"]).alias("centroids"))).select(
        "silhouette_score", "calinski_harabasz_score", "davies_bouldin_score", "number_of_clusters", F.lit(seg.k).alias("optimal_k"), curve.alias("elbow"), "centroids")
    return _write_scores(metrics, rows, projection(rows, rows), out)


def write_interpretation(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Bad replies with reasons, the report text, the labels JSON and the ai_report row."""
    from regiostat.functions.replies import unescape_newlines
    from regiostat.plans.replies import latest_usable, parsed_replies

    replies = read_table(spark, root, "model_replies")
    parsed = parsed_replies(replies)
    parsed.where(~F.col("usable")).select("reply_id", "requested_at", "reason").write.mode(
        "overwrite").parquet(f"{out}/bad_replies")
    latest = latest_usable(replies)
    latest.write.mode("overwrite").parquet(f"{out}/interpretation")
    back = spark.read.parquet(f"{out}/interpretation")
    back.select(F.col("report").alias("value")).coalesce(1).write.mode("overwrite").text(
        f"{out}/report_text")
    back.select(F.to_json("labels").alias("value")).coalesce(1).write.mode("overwrite").text(
        f"{out}/labels_json")
    back.select(F.lit(1).cast("long").alias("id"), unescape_newlines("report").alias("report_text"),
                F.to_json("labels").alias("labels_json")).write.mode("overwrite").parquet(
        f"{out}/ai_report")
    return back


def run_all(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Run every stage over the input folder ``root``, writing below ``out``."""
    from regiostat.plans.export import export_regencies_csv, export_seed_statements
    from regiostat.plans.serving import load_serving_store

    products = {
        "ingest": write_ingest(spark, root, f"{out}/ingest"),
        "clean_regencies": write_clean_regencies(spark, root, f"{out}/clean"),
        "clean_provinces": write_clean_provinces(spark, root, f"{out}/clean"),
        "profile": write_profile(spark, root, f"{out}/profile"),
    }
    seg = segment(products["clean_regencies"])
    return products | {
        "segment": write_segments(seg, f"{out}/segment"),
        "segment_scores": write_segment_scores(seg, f"{out}/segment_scores"),
        "evaluate": write_evaluation(spark, root, f"{out}/evaluate"),
        "load": load_serving_store(spark, root, table_root=f"{out}/serving", seg=seg),
        "interpret": write_interpretation(spark, root, f"{out}/interpret"),
        "seed": export_seed_statements(spark, root),
        "csv": export_regencies_csv(spark, root),
    }


def main(argv: list[str]) -> None:
    from regiostat.session import build_session, remove_stage_tables

    if len(argv) != 2:
        raise SystemExit("usage: python -m regiostat.plans.jobs INPUT_FOLDER OUTPUT_FOLDER")
    spark = build_session()
    for name, df in run_all(spark, argv[0], argv[1]).items():
        print(name, df.count())
    remove_stage_tables(spark)


if __name__ == "__main__":
    main(sys.argv[1:])
