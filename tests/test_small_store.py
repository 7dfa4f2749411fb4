"""Queries over a small folder made up for the test, with results worked out by hand.

Four regions of one province carry store labels: 1000 and 1002 cooperatives
in segment 0, 1010 and 1012 in segment 1. All other measures are the same
everywhere, so the scores are those of four points on a line. A fifth region
is new, and the store has a stale row of another province.
"""

import datetime as dt
import json
import math

import pytest

from regiostat.functions.replies import is_one_json_object
from regiostat.operators.matching import best_pairs
from regiostat.operators.serving import page_of
from regiostat.plans import cleaning, replies
from regiostat.schemas import INPUTS
from regiostat.sources.html_tables import page_table

AT = dt.datetime(2026, 3, 1)
NAMES = {1: "KOTA O'A", 2: "KOTA B", 3: "KOTA C", 4: "KOTA D", 5: "KOTA E"}
COUNT = {1: 1000, 2: 1002, 3: 1010, 4: 1012, 5: 1003}


def _write(spark, root, tables):
    for name, schema in INPUTS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def cells(no, name, count, *more):
        return [str(no), name, str(count), *more, "0", "0", "0", "Rp 2.500.000"]

    answer = {"report": "First.\\nSecond.", "labels": {"0": {"label_name": "Small", "description": "Few"}, "x": {"label_name": "Odd"}}}
    body = json.dumps({"success": True, "result": {"response": json.dumps(answer)}})
    return _write(spark, tmp_path_factory.mktemp("small") / "tables", {
        "scraped_regencies": [(1, AT, 1, i, AT, cells(i, NAMES[i], COUNT[i], "0", "0", "0")) for i in NAMES],
        "scraped_provinces": [(AT, 0, AT, cells(1, "ACEH", "1.234", "5", "6", "7"))],
        "store_regencies": [(1000 + i, 1, NAMES[i], 10, 1, 2, None, 1.5, int(i > 2), AT) for i in range(1, 5)] + [(2001, 2, "OLD", None, None, None, None, None, None, AT)],
        "model_replies": [(1, AT, 2, True, body)],
    })


def test_report_and_labels(spark, folder):
    report = replies.serve_latest_report(spark, folder).first()
    assert report.report_text == "First.\nSecond." and json.loads(report.labels_json)["0"] == {"label_name": "Small", "description": "Few"}
    labels = {r.label_key: (r.cluster_label, r.label_name, r.description) for r in replies.serve_report_labels(spark, folder).collect()}
    assert labels == {"0": (0, "Small", "Few"), "x": (None, "Odd", None)}


def test_pairs_of_labels_share_most_rows():
    # Taking the largest count first would leave 1 and 5 without partners.
    assert best_pairs({(0, 4): 10, (0, 5): 9, (1, 4): 9}) == {0: 5, 1: 4}
    assert best_pairs({}) == {} and best_pairs({(0, 3): 1, (1, 3): 2}) == {1: 3}


def test_a_damaged_lookup_is_empty(spark, tmp_path):
    for name in ("geo_provinces", "geo_regencies"):
        (tmp_path / f"{name}.parquet").write_bytes(b"PAR1 this file was cut off")
    assert cleaning.geo_lookup_provinces(spark, str(tmp_path)).count() == cleaning.geo_lookup_regencies(spark, str(tmp_path)).count() == 0


def test_a_comment_ends_a_text():
    assert page_table("<table><tr><td>A <!-- x --> B</td><td> C <b> D</b></td></tr></table>") == (None, [["AB", "CD"]])


def test_two_objects_are_not_one(spark):
    texts = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1}], [{"b":2}', '{"a":1}}, {"value":{"b":2}', '{"a":1},{"b":2}', '[{"a":1}]', "{}", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.ok for r in df.select("i", is_one_json_object("t").alias("ok")).orderBy("i").collect()] == [True, True, False, False, False, False, True, False]


def test_deep_pages_equal_near_ones(spark):
    rows = spark.range(5000).selectExpr("id", "CAST(id % 7 AS STRING) AS name").repartition(9)
    for page in (1, 40, 500, 501):
        near, deep = (page_of(rows, ["name", "id"], page, 10, near_rows=n).collect() for n in (10_000, 0))
        assert sorted(near) == sorted(deep) and len(near) == (10 if page <= 500 else 0)
