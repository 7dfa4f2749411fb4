import datetime as dt

from regiostat.operators.cleaning import clean_provinces, clean_regencies, dedupe_scraped_rows
from regiostat.sources.geo import geo_provinces_lookup, geo_regencies_lookup

T0 = dt.datetime(2026, 1, 1, 2, 0, 0)
MEAS = ["10", "5", "4", "3", "Rp 1.000", "Rp 2.000,50", "7", "Rp 9.000"]


def _raw(spark, rows):
    return spark.createDataFrame(rows, "source_id long, scraped_at timestamp, page_no int, row_pos int, "
                                       "received_at timestamp, cells array<string>")


def test_remap_collision_latest_read_wins_and_geo_uses_source_id(spark):
    rows = [
        (2, T0, 1, 0, T0, ["1", " KOTA ALFA ", *MEAS]),
        (38, T0 + dt.timedelta(days=1), 1, 0, T0 + dt.timedelta(days=1), ["1", "KOTA BETA", *MEAS]),
        (2, T0 + dt.timedelta(days=2), 1, 0, T0 + dt.timedelta(days=9), ["1", "KOTA ALFA", "11", *MEAS[1:]]),
        (5, T0, 1, 0, T0, ["No", "Kabupaten/Kota", *MEAS]),
        (5, T0, 1, 1, T0, []),
        (5, T0, 1, 2, T0, ["3", "SHORT", "1"]),
        (5, T0, 1, 3, T0, ["1.000", "KOTA GAMMA", *MEAS, "extra"]),
    ]
    raw = _raw(spark, rows)
    remap = spark.createDataFrame([(1, 1), (2, 38), (3, 36)], "from_id long, to_id long")
    # Made-up coordinate entries: a string key, a repeated key, a keyless entry.
    geo = spark.createDataFrame([
        (0, '{"province_id": "2", "regency_no": 1, "latitude": 1.5, "longitude": 2.5}'),
        (1, '{"province_id": 38, "regency_no": 1, "latitude": 9.0}'),
        (2, '{"province_id": 2, "regency_no": " 1 ", "latitude": 3.5, "longitude": null}'),
        (3, '{"regency_no": 1, "latitude": 7.0}'), (4, '[1, 2]'), (5, '{"province_id": 1.5, "regency_no": 1}'),
    ], "entry_pos long, entry string")
    lookup = {(r.province_id, r.regency_no): (r.latitude, r.longitude, r.entry_pos)
              for r in geo_regencies_lookup(geo).collect()}
    assert lookup == {(2, 1): (3.5, 0.0, 2), (38, 1): (9.0, 0.0, 1)}
    res = clean_regencies(raw, geo_regencies_lookup(geo), remap)
    out = {(r.province_id, r.regency_no): r for r in res.clean.collect()}
    assert set(out) == {(38, 1), (5, 1000)}
    win = out[(38, 1)]
    assert (win.source_id, win.regency_name, win.jumlah_koperasi) == (2, "KOTA ALFA", 11)
    assert (win.latitude, win.longitude, win.geo_matched) == (3.5, 0.0, True)
    assert (win.simpanan_pokok, win.simpanan_wajib) == (1000.0, 2000.5)
    assert out[(5, 1000)].geo_matched is False and out[(5, 1000)].latitude == 0.0
    assert [r.n_cells for r in res.rejects.collect()] == [3]


def test_dedupe_keeps_first_copy_per_scrape(spark):
    cells = ["1", "A", *MEAS]
    rows = [(1, T0, 2, 0, T0, cells), (1, T0, 1, 9, T0, cells), (1, T0 + dt.timedelta(hours=1), 1, 0, T0, cells),
            (2, T0, 1, 0, T0, cells), (1, T0 + dt.timedelta(days=1), 1, 0, T0, cells)]
    got = {(r.source_id, r.scrape_date): (r.first_page_no, r.first_row_pos, r.copies)
           for r in dedupe_scraped_rows(_raw(spark, rows)).collect()}
    assert got == {(1, T0.date()): (1, 9, 3), (2, T0.date()): (1, 0, 1),
                   (1, (T0 + dt.timedelta(days=1)).date()): (1, 0, 1)}


def test_clean_provinces_optional_cells(spark):
    rows = [(T0, 0, T0, ["1", "PROV A", *MEAS, "1.234", "45,5%", "29,0"]),
            (T0, 1, T0, ["2", "PROV B", *MEAS]),
            (T0 + dt.timedelta(days=1), 0, T0, ["1", "PROV A2", *MEAS])]
    raw = spark.createDataFrame(rows, "scraped_at timestamp, row_pos int, received_at timestamp, cells array<string>")
    geo = spark.createDataFrame([(0, '{"province_id": 2, "latitude": -1.0, "longitude": 100.0}')],
                                "entry_pos long, entry string")
    out = {r.province_id: r for r in clean_provinces(raw, geo_provinces_lookup(geo)).clean.collect()}
    assert out[1].province_name == "PROV A2" and out[1].pemetahaan_lahan == 0.0
    assert out[2].geo_matched and out[2].longitude == 100.0
    first = clean_provinces(raw.where("cells[1] = 'PROV A'"), geo_provinces_lookup(geo)).clean.first()
    assert (first.pemetahaan_lahan, first.pemetahaan_lahan_pct, first.pembangunan_gerai_pct) == (1234.0, 0.0, 29.0)
