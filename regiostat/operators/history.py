"""What regions showed over time, and regions that others hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import cell, strip_ws
from regiostat.operators.cleaning import CURRENT_ORDER, keyed_regency_rows, with_typed_measures
from regiostat.schemas import MEASURES

REGION = ["province_id", "regency_no"]


def regency_history(raw: DataFrame, remap: DataFrame) -> DataFrame:
    """One row for each version of a region: what it showed, from when until when, in how many readings.

    A reading is a region at one scrape time; of several rows the one that
    cleaning prefers counts. Successive readings that show the same are one
    version. Windows hold the readings of one region, which grow with the
    calendar only, since all rows of a scrape are merged before.
    """
    order = F.struct(*[c for c in CURRENT_ORDER if c != "scraped_at"])
    rows = keyed_regency_rows(raw, remap).groupBy(*REGION, "scraped_at").agg(F.max(order)["cells"].alias("cells"))
    values = ["regency_name", *MEASURES]
    readings = with_typed_measures(rows.withColumn("regency_name", strip_ws(cell("cells", 1)))).select(*REGION, "scraped_at", F.struct(*values).alias("shown"))
    in_time = Window.partitionBy(*REGION).orderBy("scraped_at")
    before = F.lag("shown").over(in_time)
    starts = (F.row_number().over(in_time) == 1) | ~F.col("shown").eqNullSafe(before)
    numbered = readings.withColumn("starts", starts).withColumn("version", F.count_if("starts").over(in_time))
    versions = numbered.groupBy(*REGION, "version").agg(F.min("scraped_at").alias("valid_from"), F.first("shown").alias("shown"), F.count(F.lit(1)).alias("readings"))
    until = F.lead("valid_from").over(Window.partitionBy(*REGION).orderBy("version"))
    return versions.withColumn("valid_to", until).select(*REGION, "valid_from", "valid_to", "shown.*", "readings")


def hidden_regencies(raw: DataFrame, remap: DataFrame) -> DataFrame:
    """Regions of a source whose place in the clean table a region of another source takes.

    Every source's own current row is found first; these few rows then
    compete for the province's region.
    """
    own = keyed_regency_rows(raw, remap).groupBy(*REGION, "source_id").agg(F.max(F.struct(*CURRENT_ORDER)).alias("row"))
    rivals = own.groupBy(*REGION).agg(F.max("row").alias("shown"), F.collect_list("row").alias("rows")).where(F.size("rows") > 1)
    hidden = rivals.select(*REGION, "shown", F.explode("rows").alias("row")).where("row.source_id <> shown.source_id")
    named = hidden.select(*REGION, "row.*", F.col("shown.source_id").alias("shown_source_id"), strip_ws(cell("shown.cells", 1)).alias("shown_name"))
    typed = with_typed_measures(named.withColumn("regency_name", strip_ws(cell("cells", 1))))
    return typed.select("source_id", "regency_no", "province_id", "regency_name", "jumlah_koperasi", "nilai_transaksi", "scraped_at", "shown_source_id", "shown_name")
