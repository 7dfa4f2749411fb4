import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiostat.operators.serving import (
    cascade_replace, count_pages, filter_regions, page_of, upsert_by_key, with_province_names,
)

COLS = "id long, province_id long, regency_name string, cluster_label int, v double"


def _store(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_paging_and_counts(spark):
    rows = [(i, 1, f"KOTA {i:02d}", i % 2, float(i)) for i in range(23)]
    df = _store(spark, rows)
    page = page_of(df, ["regency_name", "id"], page=3, limit=10).collect()
    assert [r.id for r in page] == [20, 21, 22] and [r.row_no for r in page] == [21, 22, 23]
    c = count_pages(df, page=3, limit=10).first()
    assert (c.total, c.total_pages, c.page, c.limit) == (23, 3, 3, 10)
    assert count_pages(df.where("id < 0"), 1, 10).first().total_pages == 0
    with pytest.raises(ValueError):
        page_of(df, ["id"], page=0, limit=10)


def test_filters_treat_zero_as_a_value(spark):
    df = _store(spark, [(1, 1, "KAB BARU", 0, 1.0), (2, 2, "KOTA K_B", 1, 2.0), (3, 3, "kab lama", None, 3.0)])
    assert [r.id for r in filter_regions(df, cluster_label=0).collect()] == [1]
    assert sorted(r.id for r in filter_regions(df, search="k_b").collect()) == [1, 2, 3]
    assert sorted(r.id for r in filter_regions(df, search="ota").collect()) == [2]
    provinces = spark.createDataFrame([(1, "P1"), (2, "P2")], "id long, province_name string")
    assert sorted(r.id for r in with_province_names(df, provinces).collect()) == [1, 2]


def test_upsert_and_cascade_are_idempotent(spark):
    store = _store(spark, [(1001, 1, "A", 0, 1.0), (1002, 1, "B", 0, 2.0), (2001, 2, "C", 1, 3.0)])
    updates = _store(spark, [(1001, 1, "A2", 1, 9.0), (3001, 3, "D", 0, 4.0)])
    once = upsert_by_key(store, updates, ["id"])
    twice = upsert_by_key(once, updates, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.id: r.regency_name for r in once.collect()}
    assert got == {1001: "A2", 1002: "B", 2001: "C", 3001: "D"}
    casc = cascade_replace(store, updates, "province_id")
    assert sorted(r.id for r in casc.collect()) == [1001, 2001, 3001]
    assert sorted(cascade_replace(casc, updates, "province_id").collect()) == sorted(casc.collect())
    assert once.columns == store.columns and casc.columns == store.columns


def test_upsert_keeps_last_update_by_order(spark):
    store = _store(spark, [(1, 1, "A", 0, 1.0)]).withColumn("t", F.lit(dt.datetime(2026, 1, 1)))
    upd = spark.createDataFrame([(1, 1, "B", 0, 2.0, dt.datetime(2026, 1, 3)),
                                 (1, 1, "C", 0, 3.0, dt.datetime(2026, 1, 2))], COLS + ", t timestamp")
    assert upsert_by_key(store, upd, ["id"], order=["t"]).first().regency_name == "B"
