"""Which dated list entries applied to each URL when it was fetched.

Lists change: a domain is added, removed and added again. Each change holds
until the next one for the same pattern of the same list, so the changes are
turned into validity intervals first. A capture is then joined as of its
fetch time with the entries for its host, every parent domain, and its exact
address. All steps are DataFrame operations. The join is a plain equality on
the pattern, so Spark can split the rows of a very frequent host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longer names are no host names.
HOST_CHARS = 253


def url_host(url: Column) -> Column:
    """The host of an absolute URL in lower case, without port, user and final dot; null if there is none.

    An IPv6 address keeps its brackets.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#\s]+\]|[^/?#:\s]+)", 1)), F.lit("."))
    return F.when(F.length(host).between(1, HOST_CHARS), host)


def url_address(url: Column) -> Column:
    """Host and path: what is left of a URL without scheme, query, fragment and final slash."""
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*([^?#\s]*)", 1)
    return F.concat(url_host(url), F.rtrim(path, F.lit("/")))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its address, its host and all parent domains."""
    host = url_host(url)
    labels = F.when(host.startswith("["), F.array(host)).otherwise(F.split(host, r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.array_append(parents, url_address(url)))


def _entry_pattern(pattern: Column) -> Column:
    """A list entry with its host in lower case; the case of a path counts, as in :func:`url_address`."""
    host = F.substring_index(pattern, "/", 1)
    return F.concat(F.lower(host), F.substring(pattern, F.length(host) + 1, F.length(pattern)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, pattern, since, until) from dated changes (list, pattern, action ``add`` or ``remove``, changed_at).

    ``until`` is null while an entry is still listed. Of changes at the same
    time a removal counts. Changes without list, pattern or time are left out.
    """
    known = changes.where("list IS NOT NULL AND pattern IS NOT NULL AND changed_at IS NOT NULL AND action IN ('add', 'remove')")
    states = known.groupBy("list", _entry_pattern(F.col("pattern")).alias("pattern"), "changed_at").agg(F.bool_and(F.col("action") == "add").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("list", "pattern").orderBy("changed_at"))
    return states.select("list", "pattern", "listed", F.col("changed_at").alias("since"), until.alias("until")).where("listed").drop("listed")


def match_lists(captures: DataFrame, changes: DataFrame, id_column: str = "page_id", url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """(id, host, fetched_at, lists, patterns) for every capture: the lists that held it when it was fetched.

    ``lists`` and ``patterns`` (the entries that applied, as ``list:pattern``)
    are sorted and empty if nothing applied, which is so for URLs without
    host and captures without time. Every row of ``captures`` gives a row.
    """
    rows = captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(time_column).alias("at"))
    asked = rows.select("row", "id", url_host(F.col("url")).alias("host"), "at", F.explode_outer(url_patterns(F.col("url"))).alias("asked"))
    entries = validity_intervals(changes)
    active = (F.col("asked") == F.col("pattern")) & (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    joined = asked.join(entries, active, "left")
    return joined.groupBy("row").agg(
        F.first("id").alias(id_column), F.first("host").alias("host"), F.first("at").alias(time_column),
        F.array_sort(F.collect_set("list")).alias("lists"),
        F.array_sort(F.collect_set(F.concat_ws(":", "list", F.when(F.col("list").isNotNull(), F.col("pattern"))))).alias("patterns"),
    ).drop("row").withColumn("patterns", F.array_remove("patterns", ""))
