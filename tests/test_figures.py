"""Readable figures over time, on rows made up for the test."""

import datetime as dt

from regiostat.operators.figures import province_monthly_trend, unreadable_figures
from regiostat.schemas import ID_REMAP, SCRAPED_REGENCIES


def _day(month, day, hour=0):
    return dt.datetime(2026, month, day, hour)


def _row(source, at, no, count, value="Rp 100", received=None):
    return source, at, 1, 0, received or at, [str(no), f"KOTA {no}", count, "1", "1", "1", "0", "0", "0", value]


def _tables(spark, rows):
    return spark.createDataFrame(rows, SCRAPED_REGENCIES), spark.createDataFrame([(9, 1)], ID_REMAP)


def test_last_readable_value_of_unreadable_cells(spark):
    rows = [_row(1, _day(1, 5), 1, "1.200"), _row(1, _day(2, 5), 1, "±12"),
            # A written 0 is a figure; a late row counts at its scrape time.
            _row(1, _day(2, 5), 2, "0"), _row(1, _day(1, 9), 3, "7,9", received=_day(3, 1)), _row(1, _day(1, 2), 3, "5"),
            _row(9, _day(2, 1), 3, None), _row(1, _day(2, 5), 4, "-", value="n/a")]
    found = {(r.regency_no, r.measure): r for r in unreadable_figures(*_tables(spark, rows)).collect()}
    assert set(found) == {(1, "jumlah_koperasi"), (3, "jumlah_koperasi"), (4, "jumlah_koperasi"), (4, "nilai_transaksi")}
    assert (found[1, "jumlah_koperasi"].cell, found[1, "jumlah_koperasi"].last_value, found[1, "jumlah_koperasi"].last_scraped_at) == ("±12", 1200.0, _day(1, 5))
    assert (found[3, "jumlah_koperasi"].cell, found[3, "jumlah_koperasi"].last_value) == (None, 7.9)
    assert found[4, "nilai_transaksi"].last_value is None and found[4, "nilai_transaksi"].last_scraped_at is None


def test_trend_carries_readable_figures_over_gaps(spark):
    rows = [_row(1, _day(1, 5), 1, "10"), _row(1, _day(1, 31, 23), 1, "12"), _row(1, _day(4, 1), 1, "n/a", value="Rp 300"),
            # Received in April, but read in February.
            _row(1, _day(2, 10), 2, "5,9", received=_day(4, 2)),
            _row(2, _day(3, 1), 1, "1")]
    trend = province_monthly_trend(*_tables(spark, rows)).orderBy("province_id", "month").collect()
    assert [(r.province_id, r.month.month, r.regions, r.jumlah_koperasi, r.nilai_transaksi, r.change) for r in trend] == [
        (1, 1, 1, 12, 100.0, None), (1, 2, 2, 17, 200.0, 5), (1, 3, 2, 17, 200.0, 0), (1, 4, 2, 17, 400.0, 0),
        (2, 3, 1, 1, 100.0, None), (2, 4, 1, 1, 100.0, 0)]


def test_no_rows_give_no_figures(spark):
    assert unreadable_figures(*_tables(spark, [])).count() == province_monthly_trend(*_tables(spark, [])).count() == 0
