"""The streaming jobs: current regions, page rows, and per-scrape row counts.

Each job aggregates with a merge that does not depend on arrival order (a
maximum or minimum over a struct, or counts). Regions and page rows are
streaming aggregations in update mode; the changed keys of every micro-batch
are upserted into a versioned table by :class:`VersionedUpsertSink`. Row
counts have about as many keys as the stream has rows, too many for streaming
state in memory: :class:`PartsSink` keeps each micro-batch's counts, and
readers add them up. The stream's checkpoint holds its progress and
aggregation state, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.numbers import parse_locale_number, truncate_to_long
from regiostat.functions.text import cell
from regiostat.operators.cleaning import (
    reject_short_rows, remap_ids, type_regency_rows, typeable_rows,
)
from regiostat.operators.ingest import data_rows
from regiostat.schemas import CLEAN_REGENCY_COLUMNS, PAGE_SNAPSHOTS, SCRAPED_REGENCIES
from regiostat.sources.html_tables import page_rows
from regiostat.streaming.sink import PartsSink, VersionedUpsertSink, run_until_caught_up, stream_table

REGION_KEYS = ["province_id", "regency_no"]
PAGE_ROW_KEYS = ["source_id", "scrape_date", "cells"]
SCRAPE_ROW_KEYS = ["source_id", "scrape_date", "page_no", "row_pos", "cells"]
SCRAPE_ROW_COUNTS = ("source_id long, scrape_date date, page_no int, row_pos int, cells array<string>, "
                     "copies long, late_copies long")
# A row is late when it arrives more than this long after its scrape.
LATE_AFTER = "INTERVAL 24 HOURS"


def latest_regencies_stream(rows: DataFrame, remap: DataFrame) -> DataFrame:
    """Streaming winners per region: the max over the cleaning order."""
    keyed = remap_ids(typeable_rows(rows), remap).withColumn(
        "regency_no", truncate_to_long(parse_locale_number(cell("cells", 0))))
    order = F.struct("scraped_at", "received_at", "source_id", "page_no", "row_pos", "cells")
    return keyed.groupBy(*REGION_KEYS).agg(F.max(order).alias("w")).select(*REGION_KEYS, "w.*")


def run_latest_regencies(spark: SparkSession, folder: str, geo_lookup: DataFrame,
                         remap: DataFrame, table_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> VersionedUpsertSink:
    """Keep the clean region table current from scraped rows landing in ``folder``.

    Short rows are written to a quarantine per batch; the maintained table
    has the columns of the clean region table.
    """
    rows = stream_table(spark, folder, "scraped_regencies", SCRAPED_REGENCIES, max_files_per_trigger)
    quarantine = (reject_short_rows(rows).writeStream.format("parquet").outputMode("append")
                  .option("path", f"{table_root}_quarantine"))
    run_until_caught_up(quarantine, f"{checkpoint}/quarantine")
    sink = VersionedUpsertSink(table_root, REGION_KEYS,
                               prepare=lambda b: type_regency_rows(b, geo_lookup))
    writer = latest_regencies_stream(rows, remap).writeStream.outputMode("update").foreachBatch(sink)
    run_until_caught_up(writer, f"{checkpoint}/regions")
    return sink


def page_rows_stream(pages: DataFrame) -> DataFrame:
    """Streaming first occurrences per (source_id, scrape_date, cells)."""
    rows = data_rows(page_rows(pages)).withColumn("scrape_date", F.to_date("fetched_at"))
    first = F.min(F.struct("fetched_at", "snapshot_id", "row_pos"))
    return rows.groupBy(*PAGE_ROW_KEYS).agg(first.alias("__f")).select(
        *PAGE_ROW_KEYS, F.col("__f.snapshot_id").alias("first_snapshot_id"),
        F.col("__f.row_pos").alias("first_row_pos"))


def run_ingest_pages(spark: SparkSession, folder: str, table_root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> VersionedUpsertSink:
    """Keep the raw page-row table current from pages landing in ``folder``."""
    pages = stream_table(spark, folder, "page_snapshots", PAGE_SNAPSHOTS, max_files_per_trigger)
    sink = VersionedUpsertSink(table_root, PAGE_ROW_KEYS)
    writer = page_rows_stream(pages).writeStream.outputMode("update").foreachBatch(sink)
    run_until_caught_up(writer, checkpoint)
    return sink


def scrape_row_counts(rows: DataFrame) -> DataFrame:
    """Copies and late copies per distinct row of each scrape."""
    late = F.col("received_at") > F.col("scraped_at") + F.expr(LATE_AFTER)
    return (rows.withColumn("scrape_date", F.to_date("scraped_at"))
            .groupBy(*SCRAPE_ROW_KEYS)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_if(late).alias("late_copies")))


def add_row_counts(counts: DataFrame) -> DataFrame:
    """One row per distinct row of each scrape, from the counts of several batches."""
    return counts.groupBy(*SCRAPE_ROW_KEYS).agg(
        F.sum("copies").alias("copies"), F.sum("late_copies").alias("late_copies"))


def run_scrape_day_counts(spark: SparkSession, folder: str, table_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> PartsSink:
    """Keep per-row copy counts current; :func:`scrape_day_counts` rolls them up."""
    rows = stream_table(spark, folder, "scraped_regencies", SCRAPED_REGENCIES, max_files_per_trigger)
    sink = PartsSink(table_root, SCRAPE_ROW_COUNTS, scrape_row_counts, add_row_counts)
    run_until_caught_up(rows.writeStream.foreachBatch(sink), checkpoint)
    return sink


def scrape_day_counts(row_counts: DataFrame) -> DataFrame:
    """(source_id, scrape_date, rows, distinct_rows, late_rows) from per-row counts."""
    return row_counts.groupBy("source_id", "scrape_date").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("late_copies").alias("late_rows"))


__all__ = ["CLEAN_REGENCY_COLUMNS", "run_ingest_pages", "run_latest_regencies",
           "run_scrape_day_counts", "scrape_day_counts"]
