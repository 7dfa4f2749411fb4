"""Plans over the stored dashboard pages: raw rows per scrape and source headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.operators import ingest as ops
from regiostat.operators.ingest import first_headers
from regiostat.plans.base import materialize
from regiostat.sources.html_tables import page_contents, page_rows
from regiostat.sources.tables import read_table


def ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw table rows of each source and scrape day, repeats across pages removed.

    Runs the ingest stage (raw rows written per source, with the source
    headers beside them) and returns the rows read back.
    """
    from regiostat.plans.jobs import write_ingest
    from regiostat.session import scratch_path

    return write_ingest(spark, root, scratch_path(spark, "ingest"))


def source_headers(spark: SparkSession, root: str) -> DataFrame:
    """The column header each source's data table shows, from its first page with one."""
    return first_headers(page_rows(read_table(spark, root, "page_snapshots")))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Pages fetched, failed, without a table or rows, and rows parsed, per source and scrape day."""
    pages = read_table(spark, root, "page_snapshots")
    return ops.source_coverage(pages, materialize(page_contents(pages)))
