"""Declared schemas of the raw inputs and the column sets of the clean tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight measures of a province or region row, in table order.
MEASURES = [
    "jumlah_koperasi", "koperasi_nib", "koperasi_npwp", "koperasi_rat",
    "simpanan_pokok", "simpanan_wajib", "volume_transaksi", "nilai_transaksi",
]
# The four measures that are counts (stored as integers).
COUNTS = MEASURES[:4]
# The four measures that are money or volume (stored as doubles).
AMOUNTS = MEASURES[4:]
# The ten clustering features: the measures, then the coordinates.
FEATURES = MEASURES + ["latitude", "longitude"]
# The three optional province cells after the measures (positions 10 to 12).
PROVINCE_EXTRAS = ["pemetahaan_lahan", "pemetahaan_lahan_pct", "pembangunan_gerai_pct"]

SCRAPED_REGENCIES = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

SCRAPED_PROVINCES = T.StructType([
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

PAGE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

GEO_ENTRIES = T.StructType([
    T.StructField("entry_pos", T.LongType()),
    T.StructField("entry", T.StringType()),
])

ID_REMAP = T.StructType([
    T.StructField("from_id", T.LongType()),
    T.StructField("to_id", T.LongType()),
])

STORE_REGENCIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("province_id", T.LongType()),
    T.StructField("regency_name", T.StringType()),
    T.StructField("jumlah_koperasi", T.LongType()),
    T.StructField("koperasi_nib", T.LongType()),
    T.StructField("koperasi_npwp", T.LongType()),
    T.StructField("koperasi_rat", T.LongType()),
    T.StructField("nilai_transaksi", T.DoubleType()),
    T.StructField("cluster_label", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_k", T.IntegerType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("body", T.StringType()),
])

INPUTS = {
    "scraped_regencies": SCRAPED_REGENCIES,
    "scraped_provinces": SCRAPED_PROVINCES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "geo_provinces": GEO_ENTRIES,
    "geo_regencies": GEO_ENTRIES,
    "id_remap": ID_REMAP,
    "store_regencies": STORE_REGENCIES,
    "model_replies": MODEL_REPLIES,
}

# Columns of the clean region table, in order.
CLEAN_REGENCY_COLUMNS = (
    ["province_id", "regency_no", "regency_name"] + MEASURES
    + ["latitude", "longitude", "geo_matched", "source_id", "scraped_at"]
)
# Columns of the clean province table, in order.
CLEAN_PROVINCE_COLUMNS = (
    ["province_id", "province_name"] + MEASURES + PROVINCE_EXTRAS
    + ["latitude", "longitude", "geo_matched"]
)
# Columns of the serving region table, in order.
SERVING_REGENCY_COLUMNS = [f.name for f in STORE_REGENCIES.fields]
