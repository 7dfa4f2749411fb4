"""The serving store: versions that switch in one step, previews of a load, and the path from pages."""

import tempfile

import pytest

from regiostat.plans import serving
from regiostat.plans.base import store_table
from regiostat.plans.ingest import ingest_pages
from regiostat.schemas import GEO_ENTRIES, ID_REMAP, PAGE_SNAPSHOTS


def test_store_diff_foretells_the_load(spark, sf0001):
    store = store_table(spark, sf0001)
    updates, _ = serving.load_updates(spark, sf0001)
    before = {r.id: r for r in serving.store_changes(store, updates).collect()}
    old, new = ({r.id: r for r in t.collect()} for t in (store, updates))
    assert set(before) == set(old) | set(new)
    for i, r in before.items():
        assert r.action == ("insert" if i not in old else "replace" if i in new else "keep")
        differing = [c for c in old[i].asDict() if old[i][c] != new[i][c] and c not in ("cluster_label", "loaded_at")] if r.action == "replace" else []
        assert r.changed_columns == differing
        assert r.old_cluster_label == (old[i].cluster_label if i in old else None)
    loaded = serving.load_serving_store(spark, sf0001)
    after = serving.store_changes(loaded, updates).collect()
    assert all(r.action != "insert" and not r.changed_columns for r in after)


def _page(rows):
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table><tr><td>menu</td></tr></table><table><tbody>{body}</tbody></table>"


def _folder(spark, pages):
    import datetime as dt

    root = tempfile.mkdtemp(prefix="pages-")
    rows = [(i, source, 1, dt.datetime(2026, 1, day, hour), "u", 200, html) for i, (source, day, hour, html) in enumerate(pages)]
    spark.createDataFrame(rows, PAGE_SNAPSHOTS).write.parquet(f"{root}/page_snapshots.parquet")
    spark.createDataFrame([], GEO_ENTRIES).write.parquet(f"{root}/geo_regencies.parquet")
    spark.createDataFrame([(7, 1)], ID_REMAP).write.parquet(f"{root}/id_remap.parquet")
    return root


def _region(no, count):
    return [no, f"KOTA {no}", count, 1, 1, 1, 0, 0, 0, "Rp 5"]


def test_store_from_pages_takes_each_regions_last_new_row(spark):
    # Pages made up for the test: source 0 is the province list, region 1000 has no id.
    pages = [(0, 1, 0, _page([_region(1, 99)])), (1, 1, 0, _page([_region(1, 10), _region(2, 20), ["3", "short"], _region(1000, 1)])),
             (1, 1, 5, _page([_region(1, 11)])), (7, 2, 0, _page([_region(2, 21)])), (1, 3, 0, None), (1, 3, 1, "<p>loading</p>")]
    expected = {1001: 11, 1002: 21}
    for more in ([], [(1, 1, 9, _page([_region(1, 10)]))]):
        # The page of the first hour is fetched again on its day: nothing changes.
        built = serving.build_store_from_pages(spark, _folder(spark, pages + more))
        assert {r.id: r.jumlah_koperasi for r in built.collect()} == expected
        assert {r.regency_name for r in built.collect()} == {"KOTA 1", "KOTA 2"}


def test_pages_without_rows_give_an_empty_store(spark):
    root = _folder(spark, [(1, 1, 0, None), (1, 1, 1, "<p>loading</p>")])
    assert ingest_pages(spark, root).count() == 0
    assert serving.build_store_from_pages(spark, root).count() == 0
