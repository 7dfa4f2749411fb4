from pyspark.sql import functions as F

from regiostat.functions.text import fold_upper, is_header_cells, like_contains_pattern, strip_ws


def test_strip_and_fold(spark):
    rows = [("  Kota Alfa\u00a0",), ("\tKOTA  ALFA ",), ("straße",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(strip_ws("t").alias("s"), fold_upper("t").alias("u")).collect()
    assert [r.s for r in out] == ["Kota Alfa", "KOTA  ALFA", "straße"]
    assert [r.u for r in out] == ["KOTA ALFA", "KOTA  ALFA", "STRASSE"]


def test_header_rule(spark):
    rows = [(["No", "Provinsi"],), ([" no ", "x"],), (["Provinsi Jawa", "x"],), (["1", "KOTA ALFA"],),
            (["1", " Kabupaten/Kota "],), (["1", "kota"],), (["1"],), (["No."],), (["2", "Kab"],)]
    df = spark.createDataFrame(rows, "cells array<string>")
    got = [r.h for r in df.select(is_header_cells("cells").alias("h")).collect()]
    assert got == [True, True, True, False, True, True, False, False, False]


def test_like_pattern_keeps_wildcards_and_escapes_backslash(spark):
    names = [("KAB BARU",), ("KOTA KXB",), ("KOTA K_B",), ("KAB\\X",)]
    df = spark.createDataFrame(names, "n string")

    def hits(term):
        return sorted(r.n for r in df.where(F.like(F.upper("n"), like_contains_pattern(F.lit(term)))).collect())

    assert hits("k_b") == sorted(["KAB BARU", "KAB\\X", "KOTA K_B", "KOTA KXB"])
    assert hits("b\\x") == ["KAB\\X"]
