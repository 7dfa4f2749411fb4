import math
import random
import re

import pytest
from pyspark.sql import functions as F

from regiostat.llm.quality_rules import apply_cutoffs, binomial_tail, learn_cutoffs, measure_quality, measure_text

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_definition(text):
    words = WORDS.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    marked = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in (i, i + 1, i + 2)}
    lines = text.split("\n")
    dup = sum(bool(WORDS.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(marked)]


def test_counts_follow_their_definition():
    rng = random.Random(3)
    texts = ["", " ", "a", "a a a a", "a b c a b c", "x\n\nx\n \n ", "é ü   <b>|"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "\u0085"]) for _ in range(rng.randint(0, 90))) for _ in range(300)]
    for text in texts:
        assert measure_text(text)[0] == by_definition(text), text


@pytest.mark.parametrize("k, n, p", [(0, 50, 0.01), (3, 40, 0.2), (39, 40, 0.5), (12, 30, 0.3), (30, 30, 0.1)])
def test_binomial_tail(k, n, p):
    exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    assert binomial_tail(k, n, p) == pytest.approx(exact, rel=1e-9)


def corpus(spark, n=3000):
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60))
    rows = []
    for i in range(n):
        bad = i % 4 == 0
        rows.append((i, plain().replace(" ", "*** " if bad else " "), ["en", None, "rare"][0 if i % 10 else 1 if i % 100 else 2], int(not bad)))
    return (spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string"),
            spark.createDataFrame([(r[0], r[3]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int"))


def test_rules_reject_bad_and_spare_small_strata(spark):
    docs, labels = corpus(spark)
    measured = measure_quality(docs)
    kept = {r.doc_id: (r.lang, r.kept) for r in apply_cutoffs(measured, learn_cutoffs(measured, labels)).collect()}
    assert len(kept) == 3000
    for i, (lang, keep) in kept.items():
        assert keep == (i % 4 != 0 or lang == "rare"), (i, lang)


def test_a_few_hundred_labels_give_cutoffs(spark):
    docs, labels = corpus(spark, 400)
    measured = measure_quality(docs.withColumn("lang", F.lit("en")))
    kept = {r.doc_id for r in apply_cutoffs(measured, learn_cutoffs(measured, labels)).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 4}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (None, "a " * 60, "en"), (2, "w" * 100_000, "en"), (2, "b", "x")], "doc_id long, text string, lang string").withColumn("kept", measure_column())
    labels = spark.createDataFrame([], "doc_id long, quality int")
    measured = measure_quality(docs)
    rows = apply_cutoffs(measured, learn_cutoffs(measured, labels)).collect()
    assert len(rows) == 4 and not any(r.kept for r in rows)
    assert apply_cutoffs(measured.limit(0), learn_cutoffs(measured.limit(0), labels)).count() == 0


def measure_column():
    return F.lit("an input column of this name")
