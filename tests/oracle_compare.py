"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["scraped_regencies", "scraped_provinces", "page_snapshots", "geo_provinces",
          "geo_regencies", "id_remap", "store_regencies", "model_replies"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck, rel=1e-9, sort_by=None):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck]
    assert len(a) == len(b), (len(a), len(b))
    idx = sort_by if sort_by is not None else list(range(len(spark_cols)))

    def order(row):
        return _key([row[i] if not isinstance(row[i], float) else round(row[i], 6) for i in idx])

    a.sort(key=order)
    b.sort(key=order)
    for x, y in zip(a, b):
        assert _close(x, y, rel), (x, y)
