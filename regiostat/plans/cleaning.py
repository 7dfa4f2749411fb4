"""Plans of the cleaning stage: number and name normalisation, quarantines,
id remapping, coordinate lookups, deduplication and the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.numbers import parse_locale_number
from regiostat.functions.text import cell, fold_upper, strip_ws
from regiostat.operators import cleaning as ops
from regiostat.operators import figures, history
from regiostat.plans.base import (
    clean_regency_table, province_geo, regency_geo, serving_id, valid_regency_no,
)
from regiostat.session import scratch_path
from regiostat.sources.tables import read_table


def parse_locale_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct measure text of the scraped regions with its parsed value."""
    raw = read_table(spark, root, "scraped_regencies").select("cells")
    texts = raw.select(F.explode(F.slice("cells", 3, 8)).alias("text")).distinct()
    return texts.where(F.col("text").isNotNull()).select(
        "text", parse_locale_number("text").alias("value"))


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw region name with its trimmed and upper-cased forms."""
    raw = read_table(spark, root, "scraped_regencies").select("cells")
    names = (raw.where(F.size("cells") >= 2).select(cell("cells", 1).alias("raw_name"))
             .where(F.col("raw_name").isNotNull()).distinct())
    return names.select("raw_name", strip_ws("raw_name").alias("trimmed"),
                        fold_upper("raw_name").alias("folded"))


def header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scraped region rows dropped as empty or as repeated headers."""
    return ops.header_rows(read_table(spark, root, "scraped_regencies"))


def reject_short_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scraped region rows too short to type (1 to 9 cells)."""
    return ops.reject_short_rows(read_table(spark, root, "scraped_regencies"))


def remap_source_ids(spark: SparkSession, root: str) -> DataFrame:
    """Province id and row count of every scraped source."""
    return ops.source_row_counts(read_table(spark, root, "scraped_regencies"),
                                 read_table(spark, root, "id_remap"))


def composite_ids(spark: SparkSession, root: str) -> DataFrame:
    """Serving id of every current region; numbers outside 0..999 are flagged."""
    clean = clean_regency_table(spark, root)
    valid = valid_regency_no()
    return clean.select(
        "province_id", "regency_no",
        F.when(valid, serving_id()).alias("id"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def geo_lookup_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Province coordinate lookup, later entries winning."""
    return province_geo(spark, root)


def geo_lookup_regencies(spark: SparkSession, root: str) -> DataFrame:
    """Region coordinate lookup keyed by scraped source id and regency_no."""
    return regency_geo(spark, root)


def geo_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per province: regions with and without coordinates."""
    clean = clean_regency_table(spark, root)
    agg = clean.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("regions"),
        F.count_if(F.col("geo_matched")).alias("matched"))
    return agg.select(
        "province_id", "regions", "matched",
        (F.col("regions") - F.col("matched")).alias("unmatched"),
        (F.col("matched") / F.col("regions") * 100.0).alias("match_pct"))


def dedupe_scraped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows per source and scrape day, with the first copy and copy count."""
    return ops.dedupe_scraped_rows(read_table(spark, root, "scraped_regencies"))


def clean_provinces(spark: SparkSession, root: str) -> DataFrame:
    """The clean province table, written with its quarantine and read back."""
    from regiostat.plans.jobs import write_clean_provinces

    return write_clean_provinces(spark, root, scratch_path(spark, "clean"))


def clean_regencies(spark: SparkSession, root: str) -> DataFrame:
    """The clean region table that all segment and serving jobs read.

    Written with its quarantine of short rows, and returned as read back.
    """
    from regiostat.plans.jobs import write_clean_regencies

    return write_clean_regencies(spark, root, scratch_path(spark, "clean"))


def unreadable_figures(spark: SparkSession, root: str) -> DataFrame:
    """Current figures that are 0 only for want of a readable number, with the last readable value."""
    return figures.unreadable_figures(read_table(spark, root, "scraped_regencies"), read_table(spark, root, "id_remap"))


def hidden_regencies(spark: SparkSession, root: str) -> DataFrame:
    """Regions lost because two sources share a province after the recode."""
    return history.hidden_regencies(read_table(spark, root, "scraped_regencies"), read_table(spark, root, "id_remap"))


def regency_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every region, to look up the region table of any past moment."""
    return history.regency_history(read_table(spark, root, "scraped_regencies"), read_table(spark, root, "id_remap"))
