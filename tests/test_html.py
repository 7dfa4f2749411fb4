import pyarrow as pa

from regiostat.operators.ingest import first_headers, first_occurrences
from regiostat.sources.html_tables import PAGES_AT_ONCE, _parse_batches, page_rows, page_table

NAV = "<table class='nav'><tr><td>Menu</td></tr></table>"
# Made-up dashboard pages for the test.
PAGE_1 = (f"<html><body>{NAV}<table><thead><tr><th>No</th><th>Provinsi</th></tr></thead>"
          "<tbody><tr><td>1</td><td>Rp <b>1.000</b></td></tr>"
          "<tr><td>No</td><td>Provinsi</td></tr>"
          "<tr><td> 2 </td><td><span>&nbsp;KOTA ALFA</span>\n</td></tr></tbody></table>"
          "<table><tr><td>footer</td></tr></table></body></html>")
PAGE_2 = (f"<html><body>{NAV}<table><tr><td>No</td><td>Kabupaten/Kota</td></tr>"
          "<tr><td>2</td><td>KOTA ALFA</td></tr><tr><td>3</td><td>KOTA BETA"
          "<table><tr><td>x</td></tr></table></td></tr><tr></tr></table></body></html>")
ONLY = "<table><tr><td>a</td><td>b</td></tr><tr><td>1</td><td>X</td></tr></table>"


def test_page_table_rules():
    header, rows = page_table(PAGE_1)
    assert header == ["No", "Provinsi"]
    assert rows == [["1", "Rp1.000"], ["No", "Provinsi"], ["2", "KOTA ALFA"]]
    header, rows = page_table(PAGE_2)
    assert header is None
    assert rows[2] == ["3", "KOTA BETAx", "x"] and rows[3] == ["x"] and rows[4] == []
    assert page_table(ONLY)[1] == [["a", "b"], ["1", "X"]]
    assert page_table("<div>loading</div>") is None
    three = "<table><tr><td>t1</td></tr></table>" * 3
    assert page_table(three, 9)[1] == [["t1"]] and page_table(three, 0)[1] == [["t1"]]


def test_text_with_a_bare_bracket_and_deep_nesting():
    assert page_table("<table><tr><td> A < B <b> c </b></td></tr></table>")[1] == [["A < Bc"]]
    deep = "<table><tr><td>" + "<div>" * 5000 + "x" + "</td></tr></table>"
    assert page_table(deep)[1] == [["x"]]


def test_rows_and_headers_per_scrape(spark):
    rows = [(1, 5, 1, "2026-01-01 01:00:00", "u", 200, PAGE_1),
            (2, 5, 2, "2026-01-01 01:00:05", "u", 200, PAGE_2),
            (3, 5, 2, "2026-01-01 01:00:09", "u", 200, PAGE_2),
            (4, 5, 3, "2026-01-01 01:00:10", "u", 500, None),
            (5, 6, 1, "2026-01-01 01:00:00", "u", 200, ONLY)]
    pages = spark.createDataFrame(rows, "snapshot_id long, source_id long, page_no int, fetched_at string, "
                                        "url string, http_status int, html string") \
        .selectExpr("snapshot_id", "source_id", "page_no", "cast(fetched_at as timestamp) as fetched_at",
                    "url", "http_status", "html")
    parsed = page_rows(pages)
    got = {(r.source_id, tuple(r.cells)): (r.first_snapshot_id, r.first_row_pos)
           for r in first_occurrences(parsed).collect()}
    assert got[(5, ("2", "KOTA ALFA"))] == (1, 2)
    assert got[(5, ("1", "Rp1.000"))] == (1, 0)
    assert (5, ("No", "Provinsi")) not in got and (5, ("No", "Kabupaten/Kota")) not in got
    assert got[(5, ("x",))] == (2, 3)
    assert got[(6, ("a", "b"))] == (5, 0) and got[(6, ("1", "X"))] == (5, 1)
    heads = {r.source_id: (list(r.header), r.snapshot_id) for r in first_headers(parsed).collect()}
    assert heads == {5: (["No", "Provinsi"], 1)}


def test_a_large_batch_of_pages_is_handed_on_in_parts():
    n = 10 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({
        "snapshot_id": list(range(n)), "source_id": [1] * n,
        "fetched_at": pa.array([0] * n, pa.timestamp("us", "UTC")), "html": [ONLY] * n})
    parts = [p.column("snapshot_id").to_pylist() for p in _parse_batches([batch])]
    assert max(len(set(p)) for p in parts) <= PAGES_AT_ONCE
    # Each page gives its table's entry and two rows.
    assert [i for p in parts for i in p] == [i for i in range(n) for _ in range(3)]
