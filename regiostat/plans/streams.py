"""Plans that run the streaming jobs over the input folder until they have
caught up, and return the table each job maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiostat.plans.base import regency_geo
from regiostat.schemas import CLEAN_REGENCY_COLUMNS
from regiostat.session import scratch_path
from regiostat.sources.tables import read_table
from regiostat.streaming import jobs


def stream_latest_regencies(spark: SparkSession, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The current-region table maintained from scraped rows read as a stream."""
    base = scratch_path(spark, "stream-latest-regencies")
    sink = jobs.run_latest_regencies(spark, root, regency_geo(spark, root),
                                     read_table(spark, root, "id_remap"),
                                     f"{base}/table", f"{base}/checkpoint", max_files_per_trigger)
    return sink.current(spark).select(*CLEAN_REGENCY_COLUMNS)


def stream_ingest_pages(spark: SparkSession, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw page-row table maintained from pages read as a stream."""
    base = scratch_path(spark, "stream-ingest-pages")
    sink = jobs.run_ingest_pages(spark, root, f"{base}/table", f"{base}/checkpoint",
                                 max_files_per_trigger)
    schema = T.StructType([
        T.StructField("source_id", T.LongType()), T.StructField("scrape_date", T.DateType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("first_snapshot_id", T.LongType()), T.StructField("first_row_pos", T.IntegerType())])
    return sink.current(spark, schema).select(*schema.fieldNames())


def stream_scrape_day_counts(spark: SparkSession, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, distinct rows and late rows per source and scrape day, from a stream."""
    base = scratch_path(spark, "stream-scrape-day-counts")
    sink = jobs.run_scrape_day_counts(spark, root, f"{base}/table", f"{base}/checkpoint",
                                      max_files_per_trigger)
    return jobs.scrape_day_counts(sink.current(spark))
