"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant is a standalone query over the input tables registered as
views under their own names. The tests run it in DuckDB and compare it with
the Spark plan of the same name; they are written independently of the
plans, straight from what each query returns.
"""

from __future__ import annotations

# Unicode white space as Python's str.isspace sees it, as an RE2 character class body.
WS = r"\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}"

# strip(x): Unicode white space removed at both ends.
def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


# The locale number rule over every cell of a list, written once as list lambdas.
PARSE_CELLS = (
    "list_transform(list_transform(list_transform(cells, "
    f"lambda x: regexp_replace(x, '[Rp{WS}]', '', 'g')), "
    "lambda s: CASE WHEN contains(s, '.') AND contains(s, ',') "
    "THEN replace(replace(s, '.', ''), ',', '.') "
    "WHEN regexp_matches(s, '\\.[^.]{3}$') THEN replace(s, '.', '') "
    "WHEN contains(s, ',') THEN replace(s, ',', '.') ELSE s END), "
    "lambda n: CASE WHEN regexp_full_match(n, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(n AS DOUBLE)) THEN TRY_CAST(n AS DOUBLE) ELSE 0.0 END)"
)

HEADER_RULE = (
    f"(lower({_strip('coalesce(cells[1], '')')}) = 'no' "
    f"OR contains(lower({_strip('coalesce(cells[1], '')')}), 'provinsi') "
    f"OR lower({_strip('coalesce(cells[2], '')')}) IN ('provinsi', 'kabupaten/kota', 'kabupaten', 'kota'))"
)


def _int_key(path: str) -> str:
    v = f"json_extract_string(j, '{path}')"
    t = f"json_type(j, '{path}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({v}, '[{WS}]*[+-]?[0-9]+[{WS}]*') "
            f"THEN TRY_CAST(regexp_replace({v}, '[{WS}]', '', 'g') AS BIGINT) END")


def _geo_cte(table: str, keys: list[str]) -> str:
    key_cols = ", ".join(f"{_int_key('$.' + k)} AS {k}" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    group = ", ".join(keys)
    return (
        f"{table}_entries AS (SELECT entry_pos, json(entry) AS j FROM {table} "
        f"WHERE json_valid(entry) AND json_type(json(entry)) = 'OBJECT'), "
        f"{table}_keyed AS (SELECT entry_pos, {key_cols}, "
        f"coalesce(TRY_CAST(json_extract_string(j, '$.latitude') AS DOUBLE), 0.0) AS latitude, "
        f"coalesce(TRY_CAST(json_extract_string(j, '$.longitude') AS DOUBLE), 0.0) AS longitude "
        f"FROM {table}_entries), "
        f"{table}_lookup AS (SELECT {group}, arg_max(latitude, entry_pos) AS latitude, "
        f"arg_max(longitude, entry_pos) AS longitude, max(entry_pos) AS entry_pos "
        f"FROM {table}_keyed WHERE {not_null} GROUP BY {group})"
    )


GEO_PROVINCES_CTE = _geo_cte("geo_provinces", ["province_id"])
GEO_REGENCIES_CTE = _geo_cte("geo_regencies", ["province_id", "regency_no"])

_COUNT_COLS = ["jumlah_koperasi", "koperasi_nib", "koperasi_npwp", "koperasi_rat"]
_AMOUNT_COLS = ["simpanan_pokok", "simpanan_wajib", "volume_transaksi", "nilai_transaksi"]


def _measures(offset: int) -> str:
    parts = [f"CAST(trunc(v[{offset + i}]) AS BIGINT) AS {c}" for i, c in enumerate(_COUNT_COLS)]
    parts += [f"v[{offset + 4 + i}] AS {c}" for i, c in enumerate(_AMOUNT_COLS)]
    return ", ".join(parts)


CLEAN_REGENCIES_CTE = (
    GEO_REGENCIES_CTE + ", "
    "reg_typeable AS (SELECT * FROM scraped_regencies WHERE len(cells) >= 10 AND NOT "
    + HEADER_RULE + "), "
    "reg_keyed AS (SELECT t.*, coalesce(m.to_id, t.source_id) AS province_id, "
    + PARSE_CELLS + " AS v FROM reg_typeable t LEFT JOIN id_remap m ON m.from_id = t.source_id), "
    "reg_ranked AS (SELECT *, CAST(trunc(v[1]) AS BIGINT) AS regency_no, row_number() OVER ("
    "PARTITION BY province_id, CAST(trunc(v[1]) AS BIGINT) ORDER BY scraped_at DESC, received_at DESC, "
    "source_id DESC, page_no DESC, row_pos DESC, cells DESC) AS rn FROM reg_keyed), "
    "clean_regencies AS (SELECT r.province_id, r.regency_no, " + _strip("r.cells[2]")
    + " AS regency_name, " + _measures(3) + ", coalesce(g.latitude, 0.0) AS latitude, "
    "coalesce(g.longitude, 0.0) AS longitude, g.province_id IS NOT NULL AS geo_matched, "
    "r.source_id, r.scraped_at FROM reg_ranked r LEFT JOIN geo_regencies_lookup g "
    "ON g.province_id = r.source_id AND g.regency_no = r.regency_no WHERE r.rn = 1)"
)

CLEAN_PROVINCES_CTE = (
    GEO_PROVINCES_CTE + ", "
    "prov_typeable AS (SELECT * FROM scraped_provinces WHERE len(cells) >= 10 AND NOT "
    + HEADER_RULE + "), "
    "prov_ranked AS (SELECT *, CAST(trunc(v[1]) AS BIGINT) AS province_id, row_number() OVER ("
    "PARTITION BY CAST(trunc(v[1]) AS BIGINT) ORDER BY scraped_at DESC, received_at DESC, "
    "row_pos DESC, cells DESC) AS rn FROM (SELECT *, " + PARSE_CELLS + " AS v FROM prov_typeable)), "
    "clean_provinces AS (SELECT p.province_id, " + _strip("p.cells[2]") + " AS province_name, "
    + _measures(3) + ", coalesce(v[11], 0.0) AS pemetahaan_lahan, "
    "coalesce(v[12], 0.0) AS pemetahaan_lahan_pct, coalesce(v[13], 0.0) AS pembangunan_gerai_pct, "
    "coalesce(g.latitude, 0.0) AS latitude, coalesce(g.longitude, 0.0) AS longitude, "
    "g.province_id IS NOT NULL AS geo_matched FROM prov_ranked p LEFT JOIN geo_provinces_lookup g "
    "ON g.province_id = p.province_id WHERE p.rn = 1)"
)

_MEASURES = _COUNT_COLS + _AMOUNT_COLS

# Per typeable region row, each measure's number, null where the cell holds none.
READ_CELLS = PARSE_CELLS.replace("ELSE 0.0 END)", "END)")

READABLE_CTE = (
    "typed AS (SELECT s.*, coalesce(m.to_id, s.source_id) AS province_id, "
    "CAST(trunc(coalesce((" + READ_CELLS + ")[1], 0.0)) AS BIGINT) AS regency_no, " + READ_CELLS + " AS r "
    "FROM scraped_regencies s LEFT JOIN id_remap m ON m.from_id = s.source_id WHERE len(cells) >= 10 AND NOT " + HEADER_RULE + "), "
    "cellwise AS (SELECT province_id, regency_no, scraped_at, received_at, source_id, page_no, row_pos, cells, "
    "unnest(range(1, 9)) AS i, unnest(cells[3:10]) AS cell, unnest(r[3:10]) AS value FROM typed)"
)

UNREADABLE_FIGURES_SQL = (
    "WITH " + READABLE_CTE + ", ranked AS (SELECT *, row_number() OVER (PARTITION BY province_id, regency_no, i ORDER BY scraped_at DESC, "
    "received_at DESC, source_id DESC, page_no DESC, row_pos DESC, cells DESC) AS place FROM cellwise), "
    "readable AS (SELECT *, row_number() OVER (PARTITION BY province_id, regency_no, i ORDER BY place) AS nth FROM ranked WHERE value IS NOT NULL) "
    "SELECT c.province_id, c.regency_no, " + repr(_MEASURES) + "[c.i] AS measure, c.cell, o.value AS last_value, o.scraped_at AS last_scraped_at "
    "FROM ranked c LEFT JOIN readable o ON o.province_id = c.province_id AND o.regency_no = c.regency_no AND o.i = c.i AND o.nth = 1 "
    "WHERE c.place = 1 AND c.value IS NULL"
)

PROVINCE_MONTHLY_TREND_SQL = (
    "WITH " + READABLE_CTE + ", months AS (SELECT DISTINCT CAST(date_trunc('month', scraped_at) AS DATE) AS month FROM typed), "
    "regions AS (SELECT province_id, regency_no, CAST(date_trunc('month', min(scraped_at)) AS DATE) AS since FROM typed GROUP BY ALL), "
    "ends AS (SELECT * FROM regions JOIN months ON month >= since), "
    "figures AS (SELECT e.province_id, e.regency_no, e.month, c.i, coalesce(arg_max(c.value, (c.scraped_at, c.received_at, c.source_id, c.page_no, c.row_pos, c.cells)), 0) AS value "
    "FROM ends e JOIN cellwise c ON c.province_id = e.province_id AND c.regency_no = e.regency_no AND c.value IS NOT NULL AND c.i IN (1, 2, 3, 4, 8) "
    "AND c.scraped_at < e.month + INTERVAL 1 MONTH GROUP BY ALL), "
    "sums AS (SELECT province_id, month, i, sum(CASE WHEN i = 8 THEN value ELSE trunc(value) END) AS total FROM figures GROUP BY ALL), "
    "provinces AS (SELECT province_id, month, count(*) AS regions FROM ends GROUP BY ALL), "
    "wide AS (SELECT p.*, " + ", ".join(
        f"coalesce((SELECT {'total' if i == 8 else 'CAST(total AS BIGINT)'} FROM sums s WHERE s.province_id = p.province_id AND s.month = p.month AND s.i = {i}), 0) AS {c}"
        for i, c in ((1, "jumlah_koperasi"), (2, "koperasi_nib"), (3, "koperasi_npwp"), (4, "koperasi_rat"), (8, "nilai_transaksi")))
    + " FROM provinces p) SELECT *, jumlah_koperasi - lag(jumlah_koperasi) OVER (PARTITION BY province_id ORDER BY month) AS change FROM wide"
)

_NEWEST = "scraped_at DESC, received_at DESC, source_id DESC, page_no DESC, row_pos DESC, cells DESC"
_SHOWN = "(regency_name, " + ", ".join(_MEASURES) + ")"

# Every typeable region row with its typed columns.
TYPED_ROWS_CTE = (
    "typed AS (SELECT province_id, CAST(trunc(v[1]) AS BIGINT) AS regency_no, " + _strip("cells[2]") + " AS regency_name, " + _measures(3)
    + ", source_id, scraped_at, received_at, page_no, row_pos, cells FROM (SELECT s.*, coalesce(m.to_id, s.source_id) AS province_id, " + PARSE_CELLS
    + " AS v FROM scraped_regencies s LEFT JOIN id_remap m ON m.from_id = s.source_id WHERE len(cells) >= 10 AND NOT " + HEADER_RULE + "))"
)

HIDDEN_REGENCIES_SQL = (
    "WITH " + TYPED_ROWS_CTE + ", ranked AS (SELECT *, row_number() OVER (PARTITION BY province_id, regency_no, source_id ORDER BY " + _NEWEST + ") AS own, "
    "first_value(source_id) OVER region AS shown_source_id, first_value(regency_name) OVER region AS shown_name FROM typed "
    "WINDOW region AS (PARTITION BY province_id, regency_no ORDER BY " + _NEWEST + ")) "
    "SELECT source_id, regency_no, province_id, regency_name, jumlah_koperasi, nilai_transaksi, scraped_at, shown_source_id, shown_name "
    "FROM ranked WHERE own = 1 AND source_id <> shown_source_id"
)

REGENCY_HISTORY_SQL = (
    "WITH " + TYPED_ROWS_CTE + ", readings AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY province_id, regency_no, scraped_at ORDER BY " + _NEWEST + ") = 1), "
    "marked AS (SELECT *, CAST(row(" + _SHOWN[1:-1] + ") IS DISTINCT FROM lag(row(" + _SHOWN[1:-1] + ")) OVER w AS INT) AS starts FROM readings "
    "WINDOW w AS (PARTITION BY province_id, regency_no ORDER BY scraped_at)), "
    "numbered AS (SELECT *, sum(starts) OVER (PARTITION BY province_id, regency_no ORDER BY scraped_at) AS version FROM marked), "
    "versions AS (SELECT province_id, regency_no, version, min(scraped_at) AS valid_from, " + ", ".join(f"any_value({c}) AS {c}" for c in ["regency_name", *_MEASURES])
    + ", count(*) AS readings FROM numbered GROUP BY province_id, regency_no, version) "
    "SELECT province_id, regency_no, valid_from, lead(valid_from) OVER (PARTITION BY province_id, regency_no ORDER BY version) AS valid_to, regency_name, "
    + ", ".join(_MEASURES) + ", readings FROM versions"
)

PEER_STANDING_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", shares AS (SELECT c.province_id, c.regency_no, s.cluster_label, "
    + ", ".join(f"CASE WHEN c.jumlah_koperasi > 0 THEN c.koperasi_{p} / c.jumlah_koperasi * 100.0 END AS pct_{p}" for p in ("nib", "npwp", "rat"))
    + " FROM clean_regencies c JOIN store_regencies s ON s.id = c.province_id * 1000 + c.regency_no "
    "WHERE c.regency_no BETWEEN 0 AND 999 AND s.cluster_label IS NOT NULL) SELECT *, "
    + ", ".join(f"CASE WHEN pct_{p} IS NOT NULL THEN 100.0 * (rank() OVER (PARTITION BY cluster_label ORDER BY pct_{p} NULLS LAST) - 1) "
                f"/ nullif(count(pct_{p}) OVER (PARTITION BY cluster_label) - 1, 0) END AS standing_{p}" for p in ("nib", "npwp", "rat"))
    + " FROM shares"
)

REMAP_SOURCE_IDS_SQL = (
    "SELECT s.source_id, coalesce(m.to_id, s.source_id) AS province_id, s.rows FROM "
    "(SELECT source_id, count(*) AS rows FROM scraped_regencies GROUP BY source_id) s "
    "LEFT JOIN id_remap m ON m.from_id = s.source_id"
)

HEADER_ROWS_SQL = (
    "SELECT source_id, scraped_at, page_no, row_pos, received_at, cells, "
    "CASE WHEN len(cells) = 0 THEN 'empty' ELSE 'header' END AS reason "
    "FROM scraped_regencies WHERE len(cells) = 0 OR " + HEADER_RULE
)

REJECT_SHORT_ROWS_SQL = (
    "SELECT source_id, scraped_at, page_no, row_pos, received_at, cells, "
    "CAST(len(cells) AS INTEGER) AS n_cells FROM scraped_regencies "
    "WHERE len(cells) BETWEEN 1 AND 9 AND NOT " + HEADER_RULE
)

DEDUPE_SCRAPED_ROWS_SQL = (
    "SELECT source_id, CAST(scraped_at AS DATE) AS scrape_date, cells, "
    "arg_min(page_no, (scraped_at, page_no, row_pos, received_at)) AS first_page_no, "
    "arg_min(row_pos, (scraped_at, page_no, row_pos, received_at)) AS first_row_pos, "
    "count(*) AS copies FROM scraped_regencies GROUP BY source_id, CAST(scraped_at AS DATE), cells"
)

PARSE_LOCALE_NUMBERS_SQL = (
    "WITH texts AS (SELECT DISTINCT unnest(cells[3:10]) AS t FROM scraped_regencies) "
    "SELECT t AS text, (" + PARSE_CELLS.replace("cells", "[t]") + ")[1] AS value "
    "FROM texts WHERE t IS NOT NULL"
)

GEO_LOOKUP_PROVINCES_SQL = (
    "WITH " + GEO_PROVINCES_CTE + " SELECT province_id, latitude, longitude, entry_pos "
    "FROM geo_provinces_lookup"
)

GEO_LOOKUP_REGENCIES_SQL = (
    "WITH " + GEO_REGENCIES_CTE + " SELECT province_id, regency_no, latitude, longitude, entry_pos "
    "FROM geo_regencies_lookup"
)

CLEAN_REGENCIES_SQL = "WITH " + CLEAN_REGENCIES_CTE + " SELECT * FROM clean_regencies"
CLEAN_PROVINCES_SQL = "WITH " + CLEAN_PROVINCES_CTE + " SELECT * FROM clean_provinces"

COMPOSITE_IDS_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + " SELECT province_id, regency_no, "
    "CASE WHEN regency_no BETWEEN 0 AND 999 THEN province_id * 1000 + regency_no END AS id, "
    "coalesce(regency_no BETWEEN 0 AND 999, false) AS valid FROM clean_regencies"
)

GEO_MATCH_RATE_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + " SELECT province_id, count(*) AS regions, "
    "count(*) FILTER (WHERE geo_matched) AS matched, count(*) FILTER (WHERE NOT geo_matched) AS unmatched, "
    "count(*) FILTER (WHERE geo_matched) / count(*) * 100.0 AS match_pct "
    "FROM clean_regencies GROUP BY province_id"
)

RECONCILE_PROVINCE_TOTALS_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + CLEAN_PROVINCES_CTE + ", "
    "r AS (SELECT province_id, count(*) AS regions, CAST(sum(jumlah_koperasi) AS BIGINT) AS rc "
    "FROM clean_regencies GROUP BY province_id) "
    "SELECT coalesce(p.province_id, r.province_id) AS province_id, p.jumlah_koperasi AS province_count, "
    "coalesce(r.regions, 0) AS regions, r.rc AS regions_count, "
    "p.jumlah_koperasi - r.rc AS difference "
    "FROM clean_provinces p FULL OUTER JOIN r ON p.province_id = r.province_id"
)

TOP_PROVINCES_BY_COOPERATIVES_SQL = (
    "WITH " + CLEAN_PROVINCES_CTE + " SELECT CAST(row_number() OVER (ORDER BY jumlah_koperasi DESC "
    "NULLS LAST, province_id) AS INTEGER) AS rank, province_id, province_name, jumlah_koperasi, "
    "koperasi_nib, koperasi_rat FROM clean_provinces ORDER BY rank LIMIT 10"
)


def _top_regencies(by: str, k: int) -> str:
    return ("WITH " + CLEAN_REGENCIES_CTE + f" SELECT CAST(row_number() OVER (ORDER BY {by} DESC "
            f"NULLS LAST, province_id, regency_no) AS INTEGER) AS rank, province_id, regency_no, "
            f"regency_name, {by} FROM clean_regencies ORDER BY rank LIMIT {k}")


TOP_REGENCIES_BY_COOPERATIVES_SQL = _top_regencies("jumlah_koperasi", 5)
TOP_REGENCIES_BY_VALUE_SQL = _top_regencies("nilai_transaksi", 5)

PROFILE_SUMMARY_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + CLEAN_PROVINCES_CTE + ", "
    "p AS (SELECT count(*) AS total_provinces, "
    "CAST(coalesce(sum(jumlah_koperasi), 0) AS BIGINT) AS total_koperasi, "
    "CAST(coalesce(sum(koperasi_nib), 0) AS BIGINT) AS nib, "
    "CAST(coalesce(sum(koperasi_npwp), 0) AS BIGINT) AS npwp, "
    "CAST(coalesce(sum(koperasi_rat), 0) AS BIGINT) AS rat, "
    "coalesce(sum(simpanan_pokok), 0.0) AS sp, coalesce(sum(simpanan_wajib), 0.0) AS sw, "
    "coalesce(sum(nilai_transaksi), 0.0) AS nt, "
    "arg_max(province_name, (jumlah_koperasi, -province_id)) AS tp_name, "
    "max(jumlah_koperasi) AS tp_count FROM clean_provinces), "
    "r AS (SELECT count(*) AS total_regencies, "
    "arg_max(regency_name, (jumlah_koperasi, -province_id, -regency_no)) AS tr_name, "
    "max(jumlah_koperasi) AS tr_count FROM clean_regencies) "
    "SELECT total_provinces, total_regencies, total_koperasi, "
    "nib AS koperasi_memiliki_nib, CASE WHEN total_koperasi = 0 THEN 0.0 ELSE round_even(nib / total_koperasi * 100.0, 2) END AS pct_nib, "
    "npwp AS koperasi_memiliki_npwp, CASE WHEN total_koperasi = 0 THEN 0.0 ELSE round_even(npwp / total_koperasi * 100.0, 2) END AS pct_npwp, "
    "rat AS koperasi_telah_rat, CASE WHEN total_koperasi = 0 THEN 0.0 ELSE round_even(rat / total_koperasi * 100.0, 2) END AS pct_rat, "
    "sp AS total_simpanan_pokok, sw AS total_simpanan_wajib, nt AS total_nilai_transaksi, "
    "coalesce(tp_name, '') AS top_province_name, coalesce(tp_count, 0) AS top_province_count, "
    "coalesce(tr_name, '') AS top_regency_name, coalesce(tr_count, 0) AS top_regency_count FROM p, r"
)


def _describe(cte: str, table: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS measure, coalesce(CAST({c} AS DOUBLE), 0.0) AS value FROM {table}"
        for c in _MEASURES)
    names = " UNION ALL ".join(f"SELECT '{c}' AS measure" for c in _MEASURES)
    return (f"WITH {cte}, long AS ({unions}), names AS ({names}) "
            "SELECT n.measure, count(l.value) AS count, avg(l.value) AS mean, stddev_samp(l.value) AS std, "
            "min(l.value) AS min, quantile_cont(l.value, 0.25) AS p25, quantile_cont(l.value, 0.5) AS median, "
            "quantile_cont(l.value, 0.75) AS p75, max(l.value) AS max "
            "FROM names n LEFT JOIN long l ON l.measure = n.measure GROUP BY n.measure")


DESCRIBE_PROVINCES_SQL = _describe(CLEAN_PROVINCES_CTE, "clean_provinces")
DESCRIBE_REGENCIES_SQL = _describe(CLEAN_REGENCIES_CTE, "clean_regencies")

_FEATURES = _MEASURES + ["latitude", "longitude"]

ASSEMBLE_FEATURES_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + " SELECT province_id, regency_no, ["
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in _FEATURES)
    + "] AS features FROM clean_regencies"
)

_STATS = ", ".join(f"avg(coalesce(CAST({c} AS DOUBLE), 0.0)) AS m_{c}, "
                   f"stddev_pop(coalesce(CAST({c} AS DOUBLE), 0.0)) AS s_{c}" for c in _FEATURES)

STANDARDIZE_FEATURES_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + f", st AS (SELECT {_STATS} FROM clean_regencies) "
    "SELECT province_id, regency_no, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (coalesce(CAST({c} AS DOUBLE), 0.0) - m_{c}) / s_{c} END "
                f"AS scaled_{c}" for c in _FEATURES)
    + " FROM clean_regencies, st"
)

SEGMENT_SCALER_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + f", st AS (SELECT count(*) AS n, {_STATS} FROM clean_regencies) "
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS position, m_{c} AS mean, s_{c} AS std, n FROM st"
                         for i, c in enumerate(_FEATURES))
)

_LABELLED = (
    "labelled AS (SELECT c.*, s.cluster_label FROM clean_regencies c JOIN store_regencies s "
    "ON s.id = c.province_id * 1000 + c.regency_no WHERE c.regency_no BETWEEN 0 AND 999 "
    "AND s.cluster_label IS NOT NULL)"
)

CLUSTER_SIZES_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + _LABELLED + " SELECT cluster_label, count(*) AS members, "
    "(SELECT count(DISTINCT cluster_label) FROM labelled) AS n_labels FROM labelled GROUP BY cluster_label"
)

CLUSTER_PROFILE_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + _LABELLED + " SELECT cluster_label, "
    + ", ".join(f"round_even(avg({c}), 2) AS {c}" for c in _COUNT_COLS + ["nilai_transaksi"])
    + ", count(regency_name) AS members FROM labelled GROUP BY cluster_label"
)

SERVE_CLUSTER_PROFILES_SQL = (
    "SELECT cluster_label, count(*) AS count, avg(jumlah_koperasi) AS avg_koperasi, "
    "avg(koperasi_nib) AS avg_nib, avg(koperasi_npwp) AS avg_npwp, avg(koperasi_rat) AS avg_rat, "
    "avg(nilai_transaksi) AS avg_nilai_transaksi FROM store_regencies GROUP BY cluster_label"
)

DASHBOARD_KPIS_SQL = (
    "WITH s AS (SELECT sum(jumlah_koperasi) AS k, sum(koperasi_nib) AS nib, sum(koperasi_rat) AS rat, "
    "sum(nilai_transaksi) AS v FROM store_regencies) "
    "SELECT CASE WHEN coalesce(k, 0) = 0 THEN 0.0 ELSE round(coalesce(nib, 0) / k * 100.0, 1) END AS nib_share_pct, "
    "CASE WHEN coalesce(k, 0) = 0 THEN 0.0 ELSE round(coalesce(rat, 0) / k * 100.0, 1) END AS rat_share_pct, "
    "round(coalesce(v, 0.0) / 1e12, 2) AS value_trillions FROM s"
)

_SERVING_PROVINCES = (
    "serving_provinces AS (SELECT province_id AS id, province_name, "
    + ", ".join(f"coalesce({c}, 0) AS {c}" for c in _COUNT_COLS) + " FROM clean_provinces)"
)

SERVE_PROVINCES_SQL = (
    "WITH " + CLEAN_PROVINCES_CTE + ", " + _SERVING_PROVINCES + " SELECT *, "
    "row_number() OVER (ORDER BY province_name COLLATE \"binary\" NULLS FIRST, id) AS row_no "
    "FROM serving_provinces"
)

DASHBOARD_TOP_LISTS_SQL = (
    "WITH " + CLEAN_PROVINCES_CTE + ", " + _SERVING_PROVINCES + ", lists AS ("
    "SELECT 'provinces' AS list_name, id, province_name AS name, CAST(jumlah_koperasi AS DOUBLE) AS value "
    "FROM serving_provinces UNION ALL "
    "SELECT 'koperasi', id, regency_name, CAST(jumlah_koperasi AS DOUBLE) FROM store_regencies UNION ALL "
    "SELECT 'nilai_transaksi', id, regency_name, nilai_transaksi FROM store_regencies), "
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY list_name ORDER BY value DESC NULLS LAST, id) "
    "AS INTEGER) AS rank FROM lists) "
    "SELECT list_name, rank, id, name, value FROM ranked WHERE rank <= 5"
)

_MATCHING = (
    "matching AS (SELECT s.id, s.province_id, s.regency_name, s.jumlah_koperasi, s.koperasi_nib, "
    "s.koperasi_npwp, s.koperasi_rat, s.nilai_transaksi, s.cluster_label, p.province_name "
    "FROM store_regencies s JOIN serving_provinces p ON p.id = s.province_id "
    "WHERE s.cluster_label = 0 AND upper(s.regency_name) LIKE '%K_B%')"
)

SERVE_REGENCY_PAGE_SQL = (
    "WITH " + CLEAN_PROVINCES_CTE + ", " + _SERVING_PROVINCES + ", " + _MATCHING + ", "
    "numbered AS (SELECT *, row_number() OVER (ORDER BY regency_name COLLATE \"binary\", id) AS row_no "
    "FROM matching) SELECT * FROM numbered WHERE row_no > 10 AND row_no <= 20"
)

SERVE_REGENCY_COUNT_SQL = (
    "WITH " + CLEAN_PROVINCES_CTE + ", " + _SERVING_PROVINCES + ", " + _MATCHING + " "
    "SELECT count(*) AS total, CAST(ceil(count(*) / 10) AS BIGINT) AS total_pages, "
    "CAST(2 AS INTEGER) AS page, CAST(10 AS INTEGER) AS \"limit\" FROM matching"
)


_SCORED = (
    _LABELLED + ", st AS (SELECT " + ", ".join(
        f"avg(coalesce(CAST({c} AS DOUBLE), 0.0)) AS m_{c}, stddev_pop(coalesce(CAST({c} AS DOUBLE), 0.0)) AS s_{c}"
        for c in _FEATURES) + " FROM labelled), "
    "pts AS (SELECT province_id, regency_no, cluster_label, ["
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (coalesce(CAST({c} AS DOUBLE), 0.0) - m_{c}) / s_{c} END"
                for c in _FEATURES)
    + "] AS x FROM labelled, st), "
    "cent AS (SELECT cluster_label, count(*) AS n, ["
    + ", ".join(f"avg(x[{i + 1}])" for i in range(len(_FEATURES)))
    + "] AS c FROM pts GROUP BY cluster_label), "
    "overall AS (SELECT count(*) AS n, (SELECT count(*) FROM cent) AS k, ["
    + ", ".join(f"avg(x[{i + 1}])" for i in range(len(_FEATURES))) + "] AS g FROM pts)"
)

CALINSKI_HARABASZ_SCORE_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + _SCORED + ", "
    "w AS (SELECT sum(pow(list_distance(p.x, c.c), 2)) AS within FROM pts p JOIN cent c USING (cluster_label)), "
    "b AS (SELECT sum(c.n * pow(list_distance(c.c, g.g), 2)) AS between FROM cent c, overall g) "
    "SELECT CASE WHEN g.k BETWEEN 2 AND g.n - 1 THEN CASE WHEN w.within = 0 THEN 1.0 "
    "ELSE (b.between / (g.k - 1)) / (w.within / (g.n - g.k)) END END AS score, "
    "w.within, b.between FROM w, b, overall g"
)

DAVIES_BOULDIN_SCORE_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + _SCORED + ", "
    "spread AS (SELECT c.cluster_label, c.c, avg(list_distance(p.x, c.c)) AS s FROM pts p "
    "JOIN cent c USING (cluster_label) GROUP BY c.cluster_label, c.c), "
    "worst AS (SELECT i.cluster_label, max(CASE WHEN list_distance(i.c, j.c) = 0 THEN 0.0 "
    "ELSE (i.s + j.s) / list_distance(i.c, j.c) END) AS r FROM spread i JOIN spread j "
    "ON i.cluster_label <> j.cluster_label GROUP BY i.cluster_label) "
    "SELECT CASE WHEN g.k BETWEEN 2 AND g.n - 1 THEN (SELECT avg(r) FROM worst) END AS score FROM overall g"
)

SILHOUETTE_SCORE_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", " + _SCORED + ", "
    "pairs AS (SELECT p.province_id, p.regency_no, p.cluster_label AS own, q.cluster_label AS other, "
    "sum(list_distance(p.x, q.x)) AS d FROM pts p JOIN pts q ON true "
    "GROUP BY p.province_id, p.regency_no, p.cluster_label, q.cluster_label), "
    "per AS (SELECT pr.province_id, pr.regency_no, pr.own, "
    "max(CASE WHEN pr.other = pr.own AND c.n > 1 THEN pr.d / (c.n - 1) END) AS a, "
    "min(CASE WHEN pr.other <> pr.own THEN pr.d / c.n END) AS b, "
    "max(CASE WHEN pr.other = pr.own THEN c.n END) AS own_n "
    "FROM pairs pr JOIN cent c ON c.cluster_label = pr.other GROUP BY pr.province_id, pr.regency_no, pr.own), "
    "vals AS (SELECT CASE WHEN own_n < 2 OR b IS NULL THEN 0.0 WHEN greatest(a, b) = 0 THEN 0.0 "
    "ELSE (b - a) / greatest(a, b) END AS s FROM per) "
    "SELECT CASE WHEN g.k BETWEEN 2 AND g.n - 1 THEN (SELECT avg(s) FROM vals) END AS silhouette, "
    "g.n AS n, CAST(g.k AS INTEGER) AS k FROM overall g"
)


KMEANS_ASSIGN_SQL = (
    "WITH " + CLEAN_REGENCIES_CTE + ", st AS (SELECT " + ", ".join(
        f"avg(coalesce(CAST({c} AS DOUBLE), 0.0)) AS m_{c}, stddev_pop(coalesce(CAST({c} AS DOUBLE), 0.0)) AS s_{c}"
        for c in _FEATURES) + " FROM clean_regencies), "
    "pts AS (SELECT province_id, regency_no, ["
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE (coalesce(CAST({c} AS DOUBLE), 0.0) - m_{c}) / s_{c} END"
                for c in _FEATURES)
    + "] AS x FROM clean_regencies, st), "
    "cent AS (SELECT s.cluster_label, ["
    + ", ".join(f"avg(p.x[{i + 1}])" for i in range(len(_FEATURES)))
    + "] AS c FROM pts p JOIN store_regencies s ON s.id = p.province_id * 1000 + p.regency_no "
    "WHERE s.cluster_label IS NOT NULL AND p.regency_no BETWEEN 0 AND 999 GROUP BY s.cluster_label) "
    "SELECT p.province_id, p.regency_no, "
    "arg_min(c.cluster_label, (list_distance(p.x, c.c), c.cluster_label)) AS cluster_label, "
    "min(list_distance(p.x, c.c)) AS distance FROM pts p, cent c GROUP BY p.province_id, p.regency_no"
)


_OK = ("coalesce(json_type(j, '$.success') = 'BOOLEAN' "
       "AND CAST(json_extract(j, '$.success') AS BOOLEAN), false)")


def _text_at(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' "
            f"THEN nullif(json_extract_string(j, '{path}'), '') END")


EXTRACT_REPLY_TEXT_SQL = (
    "WITH r AS (SELECT reply_id, CASE WHEN json_valid(body) THEN json(body) END AS j FROM model_replies) "
    f"SELECT reply_id, {_OK} AS ok, CASE WHEN {_OK} THEN coalesce("
    + ", ".join(_text_at(p) for p in ["$.result.choices[0].message.content", "$.result.response",
                                      "$.result.text"])
    + ") END AS text FROM r"
)


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "remap_source_ids": REMAP_SOURCE_IDS_SQL,
        "header_rows": HEADER_ROWS_SQL,
        "reject_short_rows": REJECT_SHORT_ROWS_SQL,
        "dedupe_scraped_rows": DEDUPE_SCRAPED_ROWS_SQL,
        "parse_locale_numbers": PARSE_LOCALE_NUMBERS_SQL,
        "geo_lookup_provinces": GEO_LOOKUP_PROVINCES_SQL,
        "geo_lookup_regencies": GEO_LOOKUP_REGENCIES_SQL,
        "clean_regencies": CLEAN_REGENCIES_SQL,
        "clean_provinces": CLEAN_PROVINCES_SQL,
        "composite_ids": COMPOSITE_IDS_SQL,
        "geo_match_rate": GEO_MATCH_RATE_SQL,
        "assemble_features": ASSEMBLE_FEATURES_SQL,
        "standardize_features": STANDARDIZE_FEATURES_SQL,
        "segment_scaler": SEGMENT_SCALER_SQL,
        "serve_cluster_profiles": SERVE_CLUSTER_PROFILES_SQL,
        "dashboard_kpis": DASHBOARD_KPIS_SQL,
        "serve_provinces": SERVE_PROVINCES_SQL,
        "dashboard_top_lists": DASHBOARD_TOP_LISTS_SQL,
        "serve_regency_page": SERVE_REGENCY_PAGE_SQL,
        "serve_regency_count": SERVE_REGENCY_COUNT_SQL,
        "kmeans_assign": KMEANS_ASSIGN_SQL,
        "extract_reply_text": EXTRACT_REPLY_TEXT_SQL,
        "hidden_regencies": HIDDEN_REGENCIES_SQL,
        "regency_history": REGENCY_HISTORY_SQL,
        "unreadable_figures": UNREADABLE_FIGURES_SQL,
    }
