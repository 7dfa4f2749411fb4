"""Shared building blocks of the query plans: the clean tables and the labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators.cleaning import clean_provinces, clean_regencies
from regiostat.session import stage_table
from regiostat.sources.geo import geo_provinces_lookup, geo_regencies_lookup
from regiostat.sources.tables import read_optional_table, read_table

# Regions are keyed in the serving store by province_id * ID_BASE + regency_no.
ID_BASE = 1000


def regency_geo(spark: SparkSession, root: str) -> DataFrame:
    return geo_regencies_lookup(read_optional_table(spark, root, "geo_regencies"))


def province_geo(spark: SparkSession, root: str) -> DataFrame:
    return geo_provinces_lookup(read_optional_table(spark, root, "geo_provinces"))


def clean_regency_table(spark: SparkSession, root: str) -> DataFrame:
    """The current regions: one typed row per (province_id, regency_no)."""
    raw = read_table(spark, root, "scraped_regencies")
    remap = read_table(spark, root, "id_remap")
    return clean_regencies(raw, regency_geo(spark, root), remap).clean


def clean_province_table(spark: SparkSession, root: str) -> DataFrame:
    """The current provinces: one typed row per province_id."""
    raw = read_table(spark, root, "scraped_provinces")
    return clean_provinces(raw, province_geo(spark, root)).clean


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used where one plan reads a derived table many times (scaler, passes,
    scores): the cleaning runs once, the lineage is cut, and a lost executor
    re-reads the written table instead of recomputing it.
    """
    return stage_table(df, "table")


def store_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_regencies")


def serving_id(province_id="province_id", regency_no="regency_no") -> F.Column:
    """The serving key of a region: province_id * 1000 + regency_no."""
    return F.col(province_id) * F.lit(ID_BASE) + F.col(regency_no)


def valid_regency_no(regency_no="regency_no") -> F.Column:
    """True when the region number fits below the id base (0..999)."""
    return F.col(regency_no).between(0, ID_BASE - 1)


def store_labels(spark: SparkSession, root: str) -> DataFrame:
    """(id, cluster_label) of store rows that carry a label."""
    return (store_table(spark, root).where(F.col("cluster_label").isNotNull())
            .select(F.col("id").alias("__store_id"), "cluster_label"))


def labelled_regions(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Current regions that the store labels, with the store's cluster_label."""
    return (clean.where(valid_regency_no())
            .join(labels, serving_id() == F.col("__store_id"), "inner")
            .drop("__store_id"))
