import random

import pytest

from regiostat.llm.line_dedup import remove_repeated_lines


def expected(rows, size):
    """Looks up every run of ``size`` lines among all runs before it."""
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0))
    first, out = {}, {}
    for k in order:
        text = rows[k][1]
        lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        gone = set()
        for n in range(len(lines) - size + 1):
            key = tuple(x for _, x in lines[n:n + size])
            where = first.setdefault(key, (k, n))
            if where[0] != k or n >= where[1] + size:
                gone.update(i for i, _ in lines[n:n + size])
        out[k] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return [(rows[k][0], out[k]) for k in range(len(rows))]


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_against_every_run(spark, size):
    rng = random.Random(size)
    pool = [f"line {i} é" for i in range(12)] + ["", " "]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    rows += [(100, rows[3][1]), (101, "same\n" * 9), (102, None), (103, ""), (None, "same\nsame\nsame\nnew\nsame"), (104, "x" * 100_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_lines string").repartition(3)
    found = remove_repeated_lines(docs, min_lines=size).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(expected(rows, size), key=str)
    assert sum(r.n_removed_lines for r in found) == sum(sum(bool(x.strip()) for x in (t or "").split("\n")) for _, t in rows) - sum(sum(bool(x.strip()) for x in (r.text or "").split("\n")) for r in found)


def test_long_lines_and_short_passages_are_runs(spark):
    notice, first, second = "All rights to this page are reserved by its publisher.", "Read more about this subject", "in our monthly letter to you"
    rows = [(1, f"one\n{notice}\nYes.\n{first}\n{second}"), (2, f"{notice}\ntwo\nYes."), (3, f"three\n{first}\n{second}\nend"), (4, f"{second}\n{first}")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "two\nYes.", 3: "three\nend", 4: rows[3][1]}


def test_maximal_runs_go_as_a_whole(spark):
    rng = random.Random(9)
    pool = [f"{i}" + "x" * rng.choice([0, 5, 15, 30, 60]) for i in range(14)]
    texts = [rng.sample(pool, rng.randint(0, 9)) for _ in range(80)]
    seen, left = set(), {}
    for i, lines in enumerate(texts):
        runs = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if b - a >= 4 or sum(map(len, lines[a:b])) >= 50]
        gone = {n for a, b in runs if tuple(lines[a:b]) in seen for n in range(a, b)}
        seen.update(tuple(lines[a:b]) for a, b in runs)
        left[i] = "\n".join(x for n, x in enumerate(lines) if n not in gone)
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs, min_lines=4).collect()} == left


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
