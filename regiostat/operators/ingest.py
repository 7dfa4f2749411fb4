"""Raw table rows from stored pages: per scrape, rows repeated across pages
(and pages fetched twice) are kept once, at their first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import is_header_cells


def is_data_row() -> F.Column:
    """True for body rows that are neither empty nor repeated header rows."""
    return (F.col("row_pos") >= 0) & (F.size("cells") > 0) & ~is_header_cells(F.col("cells"))


def data_rows(rows: DataFrame) -> DataFrame:
    """Body rows that are neither empty nor repeated header rows."""
    return rows.where(is_data_row())


def first_occurrences(rows: DataFrame) -> DataFrame:
    """One row per (source_id, scrape_date, cells) with its first snapshot and position."""
    return first_seen(rows).drop("first_fetched_at")


def first_seen(rows: DataFrame) -> DataFrame:
    """Like :func:`first_occurrences`, with the time of the first snapshot as well.

    First is the smallest (fetched_at, snapshot_id, row_pos). The minimum is
    combined on the map side, so a source with a third of all pages never
    gathers its rows in one task.
    """
    first = F.min(F.struct("fetched_at", "snapshot_id", "row_pos"))
    return (data_rows(rows).withColumn("scrape_date", F.to_date("fetched_at"))
            .groupBy("source_id", "scrape_date", "cells").agg(first.alias("__f"))
            .select("source_id", "scrape_date", "cells",
                    F.col("__f.fetched_at").alias("first_fetched_at"),
                    F.col("__f.snapshot_id").alias("first_snapshot_id"),
                    F.col("__f.row_pos").alias("first_row_pos")))


def page_headers(rows: DataFrame) -> DataFrame:
    """Per page: the thead cells, or else the first row when it is a header row."""
    thead = rows.where(F.col("row_pos") == -1).select(
        "snapshot_id", "source_id", "fetched_at", F.col("cells").alias("header"))
    first_row = rows.where(~F.col("has_thead") & (F.col("row_pos") == 0)
                           & is_header_cells(F.col("cells"))).select(
        "snapshot_id", "source_id", "fetched_at", F.col("cells").alias("header"))
    return thead.unionByName(first_row)


def first_headers(rows: DataFrame) -> DataFrame:
    """Per source: the first non-empty page header by (fetched_at, snapshot_id)."""
    heads = page_headers(rows).where(F.size("header") > 0)
    best = F.min_by(F.struct("header", "snapshot_id"), F.struct("fetched_at", "snapshot_id"))
    return heads.groupBy("source_id").agg(best.alias("__h")).select(
        "source_id", F.col("__h.header").alias("header"), F.col("__h.snapshot_id").alias("snapshot_id"))


def source_coverage(pages: DataFrame, contents: DataFrame) -> DataFrame:
    """What each source's scrape of each day yielded, with a row of zeros for a source that was missed.

    ``contents`` are the parsed ``pages`` with their table entries. A page is
    failed without html, else fetched; a fetched page can lack a table, or
    have one without data rows. ``rows_parsed`` counts repeated rows once.
    Only the scrape days, one value per calendar day, pass through the driver.
    """
    by = ["source_id", "scrape_date"]
    day = F.to_date("fetched_at").alias("scrape_date")
    visits = pages.groupBy("source_id", day).agg(
        F.count("html").alias("pages_fetched"), F.count_if(F.col("html").isNull()).alias("pages_failed"))
    tables = (contents.groupBy("source_id", day, "snapshot_id").agg(F.bool_or(is_data_row()).alias("has_rows"))
              .groupBy(*by).agg(F.count(F.lit(1)).alias("tables"), F.count_if(~F.col("has_rows")).alias("pages_without_rows")))
    parsed = first_occurrences(contents).groupBy(*by).agg(F.count(F.lit(1)).alias("rows_parsed"))
    days = [F.lit(r.scrape_date) for r in pages.select(day).distinct().collect()]
    every = pages.select("source_id").distinct().select("source_id", F.explode(F.array(*days).cast("array<date>")).alias("scrape_date"))
    joined = every.join(visits, by, "left").join(tables, by, "left").join(parsed, by, "left").na.fill(0)
    return joined.select(*by, "pages_fetched", "pages_failed", (F.col("pages_fetched") - F.col("tables")).alias("pages_without_table"),
                         "pages_without_rows", "rows_parsed")
