import datetime as dt

from regiostat.operators.ingest import source_coverage
from regiostat.schemas import PAGE_SNAPSHOTS
from regiostat.sources.html_tables import page_contents

MONDAY, TUESDAY = dt.date(2024, 5, 6), dt.date(2024, 5, 7)


def _page(snapshot, source, day, html):
    at = dt.datetime(day.year, day.month, day.day, 9, tzinfo=dt.timezone.utc)
    return (snapshot, source, 1, at, "", 200, html)


def test_every_source_has_a_row_for_every_scrape_day(spark):
    # Pages made up for this test.
    row = "<table><tr><td>1</td><td>A</td></tr></table>"
    pages = spark.createDataFrame([
        _page(1, 1, MONDAY, row), _page(2, 1, MONDAY, row), _page(3, 1, MONDAY, None),
        _page(4, 2, MONDAY, "<p>busy</p>"), _page(5, 2, MONDAY, "<table></table>"),
        _page(6, 2, TUESDAY, row)], PAGE_SNAPSHOTS)
    got = {tuple(r[:2]): tuple(r[2:]) for r in source_coverage(pages, page_contents(pages)).collect()}
    assert got == {(1, MONDAY): (2, 1, 0, 0, 1), (1, TUESDAY): (0, 0, 0, 0, 0),
                   (2, MONDAY): (2, 0, 1, 1, 0), (2, TUESDAY): (1, 0, 0, 0, 1)}


def test_no_pages_give_no_rows(spark):
    pages = spark.createDataFrame([], PAGE_SNAPSHOTS)
    assert source_coverage(pages, page_contents(pages)).collect() == []
