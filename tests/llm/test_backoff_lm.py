import math
import random
import re
from collections import Counter

import pytest

from regiostat.llm.backoff_lm import STRENGTHS, score_texts


def expected(rows):
    """The same model with plain dictionaries, word by word."""
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</s>"]
    seen = Counter()
    for text, held in rows:
        if not held:
            found = ["</s>", *tokens(text)]
            seen.update(tuple(found[i + 1 - k:i + 1]) for i in range(1, len(found)) for k in (1, 2, 3) if i + 1 >= k)
    words = {g[0]: c for g, c in seen.items() if len(g) == 1}
    n, v = sum(words.values()), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    discount = min(0.99, max(0.01, once / max(1, once + 2 * twice)))

    def probability(w, before):
        if not before:
            return ((words[w] - discount) / n if w in words else discount * v / n) if n else 1.0
        strength = STRENGTHS[len(before) - 1]
        return (seen[*before, w] + strength * probability(w, before[1:])) / (seen[before] + strength)

    out = []
    for text, _ in rows:
        found = tokens(text)
        read = ["</s>", *found]
        score = sum(math.log10(probability(w, tuple(read[max(0, i - 1):i + 1]))) for i, w in enumerate(found))
        base = sum(math.log10((words.get(w, 0) + 0.1) / (n + 0.1 * (v + 1))) for w in found)
        out.append((text, len(found), sum(w in words for w in found), n, pytest.approx(base), pytest.approx(score)))
    return sorted(out, key=lambda r: r[0] or "")


def actual(spark, rows):
    docs = spark.createDataFrame([(t, h, 1) for t, h in rows], "text string, held boolean, score int").repartition(3)
    found = score_texts(docs, "held").collect()
    return sorted([(r.text, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found], key=lambda r: r[0] or "")


def test_equals_plain_walk(spark):
    rng = random.Random(6)
    words = ["The", "the", "ÉTÉ", "cat", "sat", "on", "mat.", " x"]
    text = lambda: rng.choice([" ", "\n", "  "]).join(rng.choices(words, range(1, 9), k=rng.randint(0, 30)))
    rows = [(f"w{i} " * (i % 3) + text() + f" w{i}", i % 10 == 0) for i in range(120)] + [(None, False), ("", True), (" \t", None), ("new words only", True), ("a " * 50_000, False)]
    assert actual(spark, rows) == expected(rows)


def test_nothing_to_learn_from(spark):
    rows = [("some words", True), ("", True)]
    assert actual(spark, rows) == expected(rows)
    assert actual(spark, []) == []


def test_held_out_texts_score_better_than_single_words(spark):
    rng = random.Random(2)
    follows = {i: [rng.randrange(300) for _ in range(4)] for i in range(300)}
    rows = []
    for i in range(400):
        word, words = rng.randrange(300), []
        for _ in range(100):
            words.append(f"w{word}")
            word = rng.choice(follows[word])
        rows.append((" ".join(words), i % 10 == 0))
    docs = spark.createDataFrame(rows, "text string, held boolean")
    found = score_texts(docs, "held").where("held").collect()
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)
    assert all(r.score > r.base_score for r in found)
