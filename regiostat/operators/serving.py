"""Serving-store operators: filtered and paginated region lists, counts,
summaries, and the two ways a load replaces store rows (by id, or by province).

Loads never update in place: the new table is a union of the kept store
rows and the updates, written to a new folder; readers switch to it only
after the write has completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import like_contains_pattern
from regiostat.operators.ranks import with_total_before

# Rows up to the end of a page that one task may sort.
NEAR_ROWS = 10_000


def check_paging(page: int, limit: int) -> None:
    """Reject page or limit values below 1, as the list API does."""
    if int(page) < 1 or int(limit) < 1:
        raise ValueError(f"page and limit must be >= 1 (got page={page}, limit={limit})")


def filter_regions(rows: DataFrame, province_id: int | None = None,
                   cluster_label: int | None = None, search: str | None = None) -> DataFrame:
    """Optional equality filters and a case-insensitive name search.

    0 is a real filter value. In the search term '%' and '_' stay wildcards.
    """
    out = rows
    if province_id is not None:
        out = out.where(F.col("province_id") == F.lit(int(province_id)))
    if cluster_label is not None:
        out = out.where(F.col("cluster_label") == F.lit(int(cluster_label)))
    if search is not None:
        out = out.where(F.like(F.upper(F.col("regency_name")),
                               like_contains_pattern(F.lit(search))))
    return out


def with_province_names(rows: DataFrame, provinces: DataFrame) -> DataFrame:
    """Inner join to the serving provinces on province_id; orphans drop out."""
    names = provinces.select(F.col("id").alias("__pid"), "province_name")
    return rows.join(names, F.col("province_id") == F.col("__pid"), "inner").drop("__pid")


def page_of(rows: DataFrame, order: list[str], page: int = 1, limit: int = 10, near_rows: int = NEAR_ROWS) -> DataFrame:
    """Rows (page - 1) * limit + 1 .. page * limit of the sorted list, with row_no.

    A page near the start is a per-task top-k of page * limit rows and one
    small merge. Beyond ``NEAR_ROWS`` that merge would grow with the page, so
    rows get their numbers by running totals over all tasks instead.
    """
    check_paging(page, limit)
    skip = (int(page) - 1) * int(limit)
    if skip + int(limit) > near_rows:
        placed = with_total_before(rows, order).withColumn("row_no", (F.col("before") + 1).cast("long"))
        return placed.where(F.col("row_no").between(skip + 1, skip + int(limit))).drop("before")
    head = rows.orderBy(*order).limit(skip + int(limit))
    numbered = head.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("row_no") > skip)


def count_pages(rows: DataFrame, page: int = 1, limit: int = 10) -> DataFrame:
    """(total, total_pages, page, limit): matches and pages they fill."""
    check_paging(page, limit)
    return rows.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(int(limit))).cast("long").alias("total_pages"),
        F.lit(int(page)).cast("int").alias("page"), F.lit(int(limit)).cast("int").alias("limit"))


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str],
                  order: list[str] | None = None) -> DataFrame:
    """Whole-row replace by key: every update row replaces or adds; others stay.

    Among several updates of one key the last by ``order`` wins (a max over
    a struct, combined on the map side). Applying the same updates twice
    gives the same table.
    """
    cols = target.columns
    if order:
        best = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]),
                        F.struct(*[F.col(c) for c in order]))
        updates = updates.groupBy(*keys).agg(best.alias("__w")).select(*keys, "__w.*")
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*cols)
    return kept.unionByName(updates.select(*cols))


def cascade_replace(target: DataFrame, updates: DataFrame, parent: str) -> DataFrame:
    """Delete every target row whose parent has update rows, then add all updates."""
    cols = target.columns
    parents = updates.select(parent).distinct()
    kept = target.join(parents, parent, "left_anti").select(*cols)
    return kept.unionByName(updates.select(*cols))


def table_diff(old: DataFrame, new: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """What an upsert of ``new`` into ``old`` does to each key: (key, action, changed_columns, old, new).

    'insert' and 'keep' are keys that only the new or only the old table has;
    'replace' names the compared columns that differ, a null differing from
    every value. ``old`` and ``new`` are the rows as structs, null where
    there is none. Both tables have one row for each key.
    """
    pairs = (old.select(F.col(key), F.struct("*").alias("old"))
             .join(new.select(F.col(key), F.struct("*").alias("new")), key, "full"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "keep").otherwise("replace")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in compared]), lambda c: c.isNotNull())
    return pairs.select(key, action.alias("action"), F.when(action == "replace", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "old", "new")
