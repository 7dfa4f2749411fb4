"""Cleaning of scraped rows: header and short-row quarantine, id remap, typing,
deduplication to one current row per key, and geo enrichment.

All steps are column expressions and partial-then-final aggregates: a source
or region that carries a large share of the rows is reduced on the map side
before the shuffle, never gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.numbers import (
    parse_locale_number, truncate_to_long, with_locale_numbers,
)
from regiostat.functions.text import cell, is_header_cells, strip_ws
from regiostat.schemas import (
    AMOUNTS, CLEAN_PROVINCE_COLUMNS, CLEAN_REGENCY_COLUMNS, COUNTS, MEASURES,
    PROVINCE_EXTRAS,
)

# Rows need this many cells (id, name and the eight measures) to be typed.
MIN_CELLS = 10


def drop_reason(cells="cells") -> F.Column:
    """'empty', 'header', 'short' or null (a row that cleaning keeps)."""
    c = F.col(cells) if isinstance(cells, str) else cells
    n = F.size(c)
    return (
        F.when(n == 0, F.lit("empty"))
        .when(is_header_cells(c), F.lit("header"))
        .when(n < MIN_CELLS, F.lit("short"))
    )


def header_rows(raw: DataFrame) -> DataFrame:
    """Rows that cleaning drops as empty or as repeated headers, with the reason."""
    return (raw.withColumn("reason", drop_reason())
            .where(F.col("reason").isin("empty", "header")))


def reject_short_rows(raw: DataFrame) -> DataFrame:
    """Rows of 1 to 9 cells that are not headers: the quarantine of cleaning."""
    return (raw.where(drop_reason() == F.lit("short"))
            .withColumn("n_cells", F.size("cells")))


def typeable_rows(raw: DataFrame) -> DataFrame:
    """Rows with all ten typed cells that are neither empty nor headers."""
    return raw.where(drop_reason().isNull())


def remap_ids(df: DataFrame, remap: DataFrame, col: str = "source_id",
              out: str = "province_id") -> DataFrame:
    """Partial recode of ``col`` through (from_id, to_id); unlisted ids map to themselves.

    The recode table is small by nature (one row per scraped source); Spark
    broadcasts it when its estimated size is under the broadcast threshold
    and adaptive execution re-checks that with runtime sizes.
    """
    table = remap.select(F.col("from_id").alias("__from"), F.col("to_id").alias("__to"))
    return (df.join(table, F.col(col) == F.col("__from"), "left")
            .withColumn(out, F.coalesce(F.col("__to"), F.col(col)))
            .drop("__from", "__to"))


def source_row_counts(raw: DataFrame, remap: DataFrame) -> DataFrame:
    """Per scraped source: its province id and how many rows it carries."""
    counts = raw.groupBy("source_id").agg(F.count(F.lit(1)).alias("rows"))
    return remap_ids(counts, remap).select("source_id", "province_id", "rows")


def dedupe_scraped_rows(raw: DataFrame) -> DataFrame:
    """One row per (source_id, scrape day, cells), keeping the first copy.

    The first copy has the smallest (scraped_at, page_no, row_pos,
    received_at); copies counts the rows sharing the cells in that scrape.
    """
    first = F.min(F.struct("scraped_at", "page_no", "row_pos", "received_at"))
    return (
        raw.withColumn("scrape_date", F.to_date("scraped_at"))
        .groupBy("source_id", "scrape_date", "cells")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("source_id", "scrape_date", "cells",
                F.col("f.page_no").alias("first_page_no"),
                F.col("f.row_pos").alias("first_row_pos"), "copies")
    )


def with_typed_measures(df: DataFrame, cells: str = "cells", offset: int = 2,
                        extras: list[str] | None = None) -> DataFrame:
    """Parse the eight measure cells (and optional extra cells after them)."""
    names = MEASURES + (extras or [])
    parsed = with_locale_numbers(df, {n: cell(cells, offset + i) for i, n in enumerate(names)})
    return parsed.withColumns({n: truncate_to_long(n) for n in COUNTS})


@dataclass
class CleanResult:
    """A clean table with the rows quarantined on the way."""

    clean: DataFrame
    rejects: DataFrame


# The current row of a region is the one that is greatest in these columns, compared in turn.
CURRENT_ORDER = ["scraped_at", "received_at", "source_id", "page_no", "row_pos", "cells"]


def keyed_regency_rows(raw: DataFrame, remap: DataFrame) -> DataFrame:
    """Typeable region rows with the province_id and regency_no they belong to."""
    return remap_ids(typeable_rows(raw), remap).withColumn(
        "regency_no", truncate_to_long(parse_locale_number(cell("cells", 0))))


def latest_regency_rows(raw: DataFrame, remap: DataFrame, order: list[str] = CURRENT_ORDER) -> DataFrame:
    """Typeable region rows reduced to the current one per (province_id, regency_no).

    The winner has the latest scraped_at, then received_at, then the greatest
    source_id, page_no, row_pos and finally cells. The ordering is a max over
    a struct, so it is commutative: any batching of the rows gives the same
    winner, and the aggregate combines on the map side before the shuffle.
    """
    keyed = keyed_regency_rows(raw, remap)
    return (keyed.groupBy("province_id", "regency_no").agg(F.max(F.struct(*order)).alias("w"))
            .select("province_id", "regency_no", "w.*"))


def type_regency_rows(winners: DataFrame, geo_lookup: DataFrame) -> DataFrame:
    """Type the winning rows and attach coordinates by (source id, regency_no).

    The lookup is keyed by the source id as scraped, before the remap; a miss
    gives (0.0, 0.0) and geo_matched false. The join runs after the
    reduction to one row per region, so it touches regions, not raw rows;
    a lookup over the broadcast threshold is joined by shuffle instead.
    """
    geo = geo_lookup.select(
        F.col("province_id").alias("__gsrc"), F.col("regency_no").alias("__gno"),
        F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"))
    named = winners.withColumn("regency_name", strip_ws(cell("cells", 1)))
    typed = with_typed_measures(named).select(
        "province_id", "regency_no", "regency_name", *MEASURES, "source_id", "scraped_at")
    joined = typed.join(
        geo, (F.col("source_id") == F.col("__gsrc")) & (F.col("regency_no") == F.col("__gno")),
        "left")
    return joined.select(
        "province_id", "regency_no", "regency_name", *MEASURES,
        F.coalesce("__lat", F.lit(0.0)).alias("latitude"),
        F.coalesce("__lon", F.lit(0.0)).alias("longitude"),
        F.col("__gsrc").isNotNull().alias("geo_matched"),
        "source_id", "scraped_at",
    ).select(*CLEAN_REGENCY_COLUMNS)


def clean_regencies(raw: DataFrame, geo_lookup: DataFrame, remap: DataFrame) -> CleanResult:
    """Scraped region rows -> one typed, geo-enriched current row per region."""
    winners = latest_regency_rows(raw, remap)
    return CleanResult(type_regency_rows(winners, geo_lookup), reject_short_rows(raw))


def clean_provinces(raw: DataFrame, geo_lookup: DataFrame) -> CleanResult:
    """Scraped province rows -> one typed, geo-enriched current row per province.

    The winner per province_id has the latest scraped_at, then received_at,
    then the greatest row_pos and cells. Cells 10 to 12 are optional (0).
    """
    keyed = typeable_rows(raw).withColumn(
        "province_id", truncate_to_long(parse_locale_number(cell("cells", 0))))
    order = F.struct("scraped_at", "received_at", "row_pos", "cells")
    winners = (keyed.groupBy("province_id").agg(F.max(order).alias("w"))
               .select("province_id", "w.*"))
    named = winners.withColumn("province_name", strip_ws(cell("cells", 1)))
    typed = with_typed_measures(named, extras=PROVINCE_EXTRAS).select(
        "province_id", "province_name", *MEASURES, *PROVINCE_EXTRAS)
    geo = geo_lookup.select(
        F.col("province_id").alias("__gid"),
        F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"))
    joined = typed.join(geo, F.col("province_id") == F.col("__gid"), "left")
    clean = joined.select(
        *[c for c in CLEAN_PROVINCE_COLUMNS[:-3]],
        F.coalesce("__lat", F.lit(0.0)).alias("latitude"),
        F.coalesce("__lon", F.lit(0.0)).alias("longitude"),
        F.col("__gid").isNotNull().alias("geo_matched"),
    )
    rejects = (raw.where(drop_reason() == F.lit("short"))
               .withColumn("n_cells", F.size("cells")))
    return CleanResult(clean, rejects)


__all__ = [
    "AMOUNTS", "CleanResult", "clean_provinces", "clean_regencies", "dedupe_scraped_rows",
    "drop_reason", "header_rows", "latest_regency_rows", "reject_short_rows", "remap_ids",
    "source_row_counts", "type_regency_rows", "typeable_rows",
]
