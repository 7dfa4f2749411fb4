"""Coordinate lookups from JSON entries: one row per key, later entries winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions.replies import is_one_json_object

# A key is a JSON integer or a string of digits, optional sign, spaces at the ends.
_INTEGER_KEY = r"(?U)^\s*[+-]?[0-9]+\s*$"


def _key(raw: F.Column) -> F.Column:
    return F.when(raw.rlike(_INTEGER_KEY), F.trim(F.regexp_replace(raw, r"(?U)\s", "")).try_cast("long"))


def geo_lookup(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Parse (entry_pos, entry) JSON objects into a keyed coordinate lookup.

    Entries that are not objects, or whose key is missing, null or not an
    integer, are skipped. Per key the entry with the greatest entry_pos wins;
    a missing or null coordinate reads as 0.0. The result carries entry_pos
    of the winning entry. The reduction is a partial-then-final aggregate,
    so a key repeated many times never gathers its rows in one task.
    """
    # Every field is read as text, so one odd field never voids the whole entry.
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in keys + ["latitude", "longitude"]])
    parsed = entries.select(
        "entry_pos", F.when(is_one_json_object("entry"), F.from_json(F.col("entry"), schema)).alias("e"))
    typed = parsed.select(
        *[_key(F.col(f"e.{k}")).alias(k) for k in keys],
        F.col("entry_pos"),
        F.coalesce(F.col("e.latitude").try_cast("double"), F.lit(0.0)).alias("latitude"),
        F.coalesce(F.col("e.longitude").try_cast("double"), F.lit(0.0)).alias("longitude"),
    ).where(F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    latest = F.max_by(F.struct("latitude", "longitude", "entry_pos"), F.col("entry_pos"))
    return (
        typed.groupBy(*keys).agg(latest.alias("w"))
        .select(*keys, "w.latitude", "w.longitude", "w.entry_pos")
    )


def geo_provinces_lookup(entries: DataFrame) -> DataFrame:
    """Province coordinates keyed by province_id."""
    return geo_lookup(entries, ["province_id"])


def geo_regencies_lookup(entries: DataFrame) -> DataFrame:
    """Region coordinates keyed by (scraped source id, regency_no).

    The lookup file names the source id of the scraped page as province_id.
    """
    return geo_lookup(entries, ["province_id", "regency_no"])

