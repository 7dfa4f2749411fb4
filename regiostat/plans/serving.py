"""Plans of the serving API and of loading the serving store: region list
pages and counts, summary, provinces, cluster profiles, dashboard figures,
and the by-id and by-province loads of newly cleaned regions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.functions.numbers import round_half_away
from regiostat.operators import serving as ops
from regiostat.operators.cleaning import latest_regency_rows, reject_short_rows, type_regency_rows
from regiostat.operators.matching import match_labels
from regiostat.operators.ranking import top_k
from regiostat.operators.util import combine_single_rows
from regiostat.plans.base import (
    clean_province_table, clean_regency_table, materialize, regency_geo, serving_id, store_labels, store_table,
    valid_regency_no,
)
from regiostat.plans.evaluation import flatten, segment_scores
from regiostat.plans.segments import SCALED, Segmentation, segment
from regiostat.schemas import COUNTS, SERVING_REGENCY_COLUMNS
from regiostat.session import scratch_path
from regiostat.sources.files import read_current_version, write_new_version
from regiostat.sources.tables import read_table

# Length of each dashboard top list.
DASHBOARD_TOP = 5
TRILLION = 1e12


@dataclass(frozen=True)
class RegionListRequest:
    """Parameters of the region list API (all filters optional)."""

    province_id: int | None = None
    cluster_label: int | None = None
    search: str | None = None
    page: int = 1
    limit: int = 10


# The request the region list plans answer when called without one.
EXAMPLE_REQUEST = RegionListRequest(cluster_label=0, search="k_b", page=2, limit=10)


def serving_provinces(spark: SparkSession, root: str) -> DataFrame:
    """The serving province table: clean provinces keyed by id, counts null as 0."""
    return clean_province_table(spark, root).select(
        F.col("province_id").alias("id"), "province_name",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTS])


def _matching_regions(spark: SparkSession, root: str, req: RegionListRequest) -> DataFrame:
    rows = ops.filter_regions(store_table(spark, root), req.province_id, req.cluster_label,
                              req.search)
    return ops.with_province_names(rows, serving_provinces(spark, root))


def serve_regency_page(spark: SparkSession, root: str,
                       request: RegionListRequest = EXAMPLE_REQUEST) -> DataFrame:
    """One page of the region list: filtered, named, sorted by name then id."""
    rows = _matching_regions(spark, root, request).drop("loaded_at")
    page = ops.page_of(rows, ["regency_name", "id"], request.page, request.limit)
    return page.select(*[c for c in SERVING_REGENCY_COLUMNS if c != "loaded_at"],
                       "province_name", "row_no")


def serve_regency_count(spark: SparkSession, root: str,
                        request: RegionListRequest = EXAMPLE_REQUEST) -> DataFrame:
    """How many regions match the list filters and how many pages they fill."""
    return ops.count_pages(_matching_regions(spark, root, request), request.page, request.limit)


def serve_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, store totals and the clustering metrics map, one row."""
    store = store_table(spark, root)
    totals = store.agg(
        F.count(F.lit(1)).alias("total_regencies"),
        F.coalesce(F.sum("jumlah_koperasi"), F.lit(0)).alias("total_koperasi"),
        F.coalesce(F.sum("koperasi_nib"), F.lit(0)).alias("total_nib"),
        F.coalesce(F.sum("koperasi_npwp"), F.lit(0)).alias("total_npwp"),
        F.coalesce(F.sum("koperasi_rat"), F.lit(0)).alias("total_rat"),
        F.coalesce(F.sum("nilai_transaksi"), F.lit(0.0)).alias("total_nilai_transaksi"),
    )
    provinces = serving_provinces(spark, root).agg(F.count(F.lit(1)).alias("total_provinces"))
    metrics = flatten(segment_scores(spark, root)).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))
    return combine_single_rows(provinces, totals, metrics).select(
        "total_provinces", "total_regencies", "total_koperasi", "total_nib", "total_npwp",
        "total_rat", "total_nilai_transaksi", "metrics")


def serve_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Every serving province with its counts, numbered in name order.

    The numbering is one ordered window: province lists are small by nature
    (one row per province).
    """
    order = [F.col("province_name").asc_nulls_first(), F.col("id").asc()]
    return serving_provinces(spark, root).withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order)).cast("long")).orderBy("row_no")


def serve_cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Size and unrounded means per store cluster label (null is its own group)."""
    return store_table(spark, root).groupBy("cluster_label").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("jumlah_koperasi").alias("avg_koperasi"), F.avg("koperasi_nib").alias("avg_nib"),
        F.avg("koperasi_npwp").alias("avg_npwp"), F.avg("koperasi_rat").alias("avg_rat"),
        F.avg("nilai_transaksi").alias("avg_nilai_transaksi"))


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Business-number and annual-meeting shares, and total value in trillions."""
    s = store_table(spark, root).agg(
        F.sum("jumlah_koperasi").alias("k"), F.sum("koperasi_nib").alias("nib"),
        F.sum("koperasi_rat").alias("rat"), F.sum("nilai_transaksi").alias("v"))
    total = F.coalesce(F.col("k"), F.lit(0))

    def share(part: str) -> F.Column:
        return F.when(total == 0, F.lit(0.0)).otherwise(
            round_half_away(F.coalesce(F.col(part), F.lit(0)) / total * 100.0, 1))

    return s.select(share("nib").alias("nib_share_pct"), share("rat").alias("rat_share_pct"),
                    round_half_away(F.coalesce(F.col("v"), F.lit(0.0)) / TRILLION, 2)
                    .alias("value_trillions"))


def dashboard_top_lists(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's three top-five lists."""
    store = store_table(spark, root)

    def listing(df: DataFrame, name: str, label: str, by: str) -> DataFrame:
        return top_k(df, by, DASHBOARD_TOP, ["id"]).select(
            F.lit(name).alias("list_name"), "rank", "id", F.col(label).alias("name"),
            F.col(by).cast("double").alias("value"))

    return (listing(serving_provinces(spark, root), "provinces", "province_name", "jumlah_koperasi")
            .unionByName(listing(store, "koperasi", "regency_name", "jumlah_koperasi"))
            .unionByName(listing(store, "nilai_transaksi", "regency_name", "nilai_transaksi")))


def serving_rows(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): segmented regions in the columns of the serving table, but for the load time.

    Regions whose number does not fit the id are rejected.
    """
    fits = F.coalesce(valid_regency_no(), F.lit(False))
    rows = regions.where(fits).select(
        serving_id().alias("id"), "province_id", "regency_name",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTS],
        F.coalesce(F.col("nilai_transaksi"), F.lit(0.0)).alias("nilai_transaksi"), F.col("cluster_label").cast("int"))
    return rows, regions.where(~fits)


def load_updates(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None, seg: Segmentation | None = None):
    """(updates, rejects): current regions conformed to the serving schema.

    cluster_label comes from segmenting this load, or from ``seg`` if that is
    done. Without a load time the latest scrape time of the load is used, so
    reruns give the same rows.
    """
    regions = (seg or segment(materialize(clean_regency_table(spark, root)))).regions
    rows, rejects = serving_rows(regions)
    stamp = loaded_at if loaded_at is not None else regions.agg(F.max("scraped_at")).first()[0]
    return rows.withColumn("loaded_at", F.lit(stamp).cast("timestamp")), rejects.drop(*SCALED)


def load_serving_store(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None,
                       table_root: str | None = None, seg: Segmentation | None = None) -> DataFrame:
    """The serving region table after upserting this load by id.

    The new version is written below ``table_root`` (by default a folder of
    its own) and becomes current in one step; regions without an id are set
    aside in its folder ``rejects``.
    """
    table_root = table_root or scratch_path(spark, "serving-regencies")
    updates, rejects = load_updates(spark, root, loaded_at, seg)
    rejects.write.mode("overwrite").parquet(f"{table_root}/rejects")
    write_new_version(ops.upsert_by_key(store_table(spark, root), updates, ["id"]), table_root)
    return read_current_version(spark, table_root)


def cascade_replace_store(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None,
                          table_root: str | None = None) -> DataFrame:
    """The serving region table after replacing every province this load touches, written like :func:`load_serving_store`."""
    table_root = table_root or scratch_path(spark, "serving-regencies")
    updates, _ = load_updates(spark, root, loaded_at)
    write_new_version(ops.cascade_replace(store_table(spark, root), updates, "province_id"), table_root)
    return read_current_version(spark, table_root)


def store_changes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """(id, action, changed_columns, old_cluster_label, new_cluster_label) of loading ``updates`` into ``store``.

    Labels are shown and not compared, as their numbers mean nothing across
    segmentations; neither is the load time.
    """
    compared = [c for c in SERVING_REGENCY_COLUMNS if c not in ("id", "cluster_label", "loaded_at")]
    return ops.table_diff(store, updates, "id", compared).select(
        "id", "action", "changed_columns", F.col("old.cluster_label").alias("old_cluster_label"), F.col("new.cluster_label").alias("new_cluster_label"))


def store_diff(spark: SparkSession, root: str) -> DataFrame:
    """Preview of the next load: which regions it inserts, replaces or keeps, and which columns change."""
    return store_changes(store_table(spark, root), load_updates(spark, root)[0])


def build_store_from_pages(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """The serving region table from nothing but fetched pages.

    Pages give raw rows, of which each region's last new one counts: a row
    seen again on the same day changes nothing. The run writes the raw rows,
    the clean regions, short rows, the segmentation with its model, regions
    without an id, and the serving table, all below ``table_root``.
    """
    from regiostat.plans.jobs import ingested_rows, write_segments

    table_root = table_root or scratch_path(spark, "page-store")
    raw = ingested_rows(spark, root, f"{table_root}/ingest").where("source_id <> 0").withColumn("scraped_at", F.col("first_fetched_at"))
    reject_short_rows(raw).write.mode("overwrite").parquet(f"{table_root}/clean/regency_rejects")
    winners = latest_regency_rows(raw, read_table(spark, root, "id_remap"), ["scraped_at", "first_snapshot_id", "first_row_pos", "source_id", "cells"])
    type_regency_rows(winners, regency_geo(spark, root)).write.mode("overwrite").parquet(f"{table_root}/clean/regencies")
    seg = segment(spark.read.parquet(f"{table_root}/clean/regencies"))
    rows, rejects = serving_rows(write_segments(seg, f"{table_root}/segment"))
    rejects.write.mode("overwrite").parquet(f"{table_root}/rejects")
    write_new_version(rows, table_root)
    return read_current_version(spark, table_root)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Regions that changed kind since the last load: this run's segments beside the store's.

    The run writes its elbow curve, the chosen k and the model.
    """
    from regiostat.plans.jobs import write_segments

    regions = write_segments(segment(materialize(clean_regency_table(spark, root))), scratch_path(spark, "migration"))
    return moves(regions, store_labels(spark, root).withColumnRenamed("cluster_label", "old"))


def moves(regions: DataFrame, labels: DataFrame) -> DataFrame:
    """(keys, new_label, old_label, matched_label, moved) of regions against the store's labels.

    ``matched_label`` is the store's label that stands for the same segment;
    segments are matched so that as few regions as possible have moved.
    """
    own = F.when(valid_regency_no(), serving_id())
    both = materialize(regions.join(labels, own == F.col("__store_id"), "left").select(
        "province_id", "regency_no", F.col("cluster_label").alias("new_label"), F.col("old").alias("old_label")))
    pairs = F.coalesce(*[F.when(F.col("new_label") == new, F.lit(old)) for new, old in match_labels(both, "new_label", "old_label").items()], F.lit(None).cast("int"))
    return both.withColumn("matched_label", pairs).withColumn("moved", F.when(F.col("old_label").isNotNull(), ~F.col("old_label").eqNullSafe(F.col("matched_label"))))
