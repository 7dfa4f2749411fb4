import random

import numpy as np
import pyarrow as pa

from regiostat.llm import span_dedup
from regiostat.llm.line_dedup import remove_repeated_lines
from regiostat.llm.span_dedup import remove_earlier_spans


def expected(rows, length):
    """Every string of every text, looked up among all strings of smaller ids."""
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            key = data[s:s + length]
            order = (i is None, i or 0)
            first[key] = min(first.get(key, order), order)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < (i is None, i or 0):
                gone[s:s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


def actual(spark, rows, length=50):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_bytes string").repartition(3)
    found = remove_earlier_spans(docs, length=length).collect()
    return sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in found], key=str)


def test_against_every_string(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "é", "gamma", "of", "the", "straße", "x"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [text(30) for _ in range(6)]
    rows = []
    for i in range(150):
        parts = [text(rng.randint(0, 40)) for _ in range(3)]
        if i % 3:
            parts.insert(rng.randint(0, 3), rng.choice(passages)[rng.randint(0, 40):])
        rows.append((i, " ".join(parts)))
    rows += [(200 + i, rows[i][1]) for i in range(20)] + [(5, rows[7][1]), (None, rows[3][1]), (None, rows[3][1]),
                                                        (300, None), (301, ""), (302, "a" * 49), (303, "a" * 120), (304, "a" * 70),
                                                        (305, "\0" * 60), (306, "\0" * 51)]
    assert actual(spark, rows) == expected(rows, 50)
    assert actual(spark, rows, 24) == expected(rows, 24)


def test_strings_of_a_frequent_anchor_spread(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    footer, passage = text(35), text(90)
    rows = [(i, text(60) + (passage if i % 7 == 0 else "") + footer + text(60)) for i in range(300)]
    rows += [(400 + i, "x" + rows[i][1][20:]) for i in range(0, 300, 9)] + [(7, rows[8][1]), (None, rows[5][1])]
    for most in (0, 20, span_dedup.FREQUENT):
        monkeypatch.setattr(span_dedup, "FREQUENT", most)
        assert actual(spark, rows) == expected(rows, 50)


def test_questions_about_a_frequent_anchor_have_many_keys():
    rng = random.Random(2)
    footer = "a footer that is in every document"
    texts = ["".join(rng.choice("abcdefgh") for _ in range(60)) + footer + "".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(200)]
    sink = pa.BufferOutputStream()
    table = pa.table({"doc_id": range(200), "text": texts})
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    block = span_dedup._Block(sink.getvalue(), "doc_id", "text", 50)
    keys, shared, counts = block.anchors()
    assert counts.max() > 100
    block.select(shared, counts > 100)
    asked = span_dedup._Questions(block)
    assert np.unique(asked.keys, return_counts=True)[1].max() <= 100


def test_empty_table(spark):
    assert actual(spark, []) == []


def test_extra_columns_of_any_type_stay(spark):
    docs = spark.sql("""
        SELECT id AS doc_id, 'short' AS text, id AS block, timestamp'2024-01-02 03:04:05' AS at, date'2024-01-02' AS day,
               array('a', null) AS tags, map('k', id) AS counts, named_struct('x', 1.5D, 'y', array(id)) AS nested, 1.25BD AS price
        FROM range(4)""")
    same = remove_earlier_spans(docs, as_text=True).select(*docs.columns)
    assert sorted(map(str, same.collect())) == sorted(map(str, docs.collect()))
    kept = remove_repeated_lines(docs).select(*docs.columns)
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
