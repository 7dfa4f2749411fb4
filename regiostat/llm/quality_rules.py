"""Quality rules whose cutoffs keep a stated share of good documents.

Five shares describe a text: symbols, exclamation marks and capitals among
its word characters, repeated words and repeated lines. A rule rejects
documents whose share is at or above a cutoff. Cutoffs are not guessed:
labelled documents show, per stratum (such as a language), how many good
documents all rules together would reject.

A third of the good labels and the bad ones draw up a plan: which rule comes
first, and how far its cutoff may come down. The plan is a row of steps, each
of which lowers one cutoff by a thousandth, so rules reject ever more. The
other good labels, which had no say in it, test the steps in that order: a
step is admissible if an exact binomial test shows that the rules as they
then stand reject at most ``max_false_rejection`` of all good documents of
the stratum. The first step that fails ends the row, so its steps need no
correction for their number.

The error probability is split over the strata. A stratum whose whole plan
passes needs its part no more and leaves it to the others (Holm's step-down).
Of the admissible steps the one that removes most bad documents is taken,
with a good one counting as much as ``GOOD_WEIGHT`` bad.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.session import stage_table

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = ["symbols", "marks", "capitals", "repeated_words", "repeated_lines"]
GOOD_WEIGHT = 10
# Shares are counted in thousandths: so many cutoffs a rule has.
STEPS = 1000
# One in so many good labels helps to draw up the plan; the others test it.
PLANNING = 3


def measure_text(text: str) -> tuple[list[int], list[int]]:
    """The counts of one text, and its five shares in thousandths."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes.split() knows the ASCII white space only
    n = len(words)
    chars = len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r")
    symbols = sum(text.count(c) for c in SYMBOLS)
    threes = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(threes)) < len(threes):
        seen: set = set()
        twice = {t for t in threes if t in seen or seen.add(t)}
        last = -1
        for i, three in enumerate(threes):
            if three in twice:
                repeated += i + 2 - max(last, i - 1)
                last = i + 2
    lines = [line for line in text.split("\n") if line.encode("utf-8", "surrogatepass").split()]
    dup_lines = len(lines) - len(set(lines))
    capitals = sum(map(str.isupper, text))
    share = lambda part, whole: min(STEPS, STEPS * part // whole) if whole else 0
    return ([n, chars, symbols, dup_lines, repeated],
            [share(symbols, chars), share(text.count("!"), chars), share(capitals, chars),
             share(repeated, n), share(dup_lines, len(lines))])


def measure_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts of every whole text (``COUNTS``), its shares as a struct ``shares``, and ``base_failed``.

    Words are runs without ASCII white space. ``n_repeat_words`` counts words
    inside any three-word sequence that the text has twice or more.
    ``base_failed`` marks texts under 50 words or with over half their words
    repeated. A null text has no words. Input columns of the added names are
    replaced.
    """
    added = [*COUNTS, "shares", "base_failed"]
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c not in added])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure_text(t.as_py() or "") for t in batch.column(text_column)]
            counts = [pa.array([f[0][k] for f in found], pa.int64()) for k in range(len(COUNTS))]
            shares = pa.StructArray.from_arrays([pa.array([f[1][k] for f in found], pa.int32()) for k in range(len(RULES))], RULES)
            yield pa.RecordBatch.from_arrays([*batch.columns, *counts, shares], [*batch.schema.names, *COUNTS, "shares"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    shares = f"shares struct<{', '.join(f'{r}: int' for r in RULES)}>"
    measured = docs.mapInArrow(measure, ", ".join([*fields, *[f"{c} long" for c in COUNTS], shares]))
    return measured.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial(n, p), added up from the largest term down."""
    if k >= n:
        return 1.0
    mode = min(k, int((n + 1) * p))
    log_term = (math.lgamma(n + 1) - math.lgamma(mode + 1) - math.lgamma(n - mode + 1)
                + mode * math.log(p) + (n - mode) * math.log1p(-p))
    top, total, odds = math.exp(log_term), 0.0, p / (1 - p)
    term, i = top, mode
    while i >= 0 and term > total * 1e-17:
        total += term
        term *= i / (n - i + 1) / odds
        i -= 1
    term, i = top, mode
    while i < k and term > total * 1e-17:
        term *= (n - i) / (i + 1) * odds
        total += term
        i += 1
    return min(1.0, total)


def lowest_cutoff(good: dict[int, int], bad: dict[int, int]) -> tuple[int, int | None]:
    """How much a rule gains by its best cutoff, and that cutoff (None if it gains nothing).

    ``good`` and ``bad`` count planning documents by share; a cutoff rejects
    shares at or above it.
    """
    gain, best, so_far = 0, None, 0
    for share in sorted((s for s in {*good, *bad} if s > 0), reverse=True):
        so_far += bad.get(share, 0) - GOOD_WEIGHT * PLANNING * good.get(share, 0)
        if so_far > gain:
            gain, best = so_far, share
    return gain, best


def _plan(rows: pd.DataFrame) -> pd.DataFrame:
    """Per rule of a stratum its lowest cutoff and its turn; rules that gain most come first."""
    found = {}
    for rule in RULES:
        own = rows[rows.rule == rule]
        found[rule] = lowest_cutoff(*[dict(zip(own["share"].tolist(), own[c].tolist(), strict=True)) for c in ("good", "bad")])
    turns = sorted(RULES, key=lambda rule: -found[rule][0])
    out = {"stratum": rows.stratum.iloc[0]} | {r: found[r][1] for r in RULES} | {f"{r}_turn": turns.index(r) for r in RULES}
    return pd.DataFrame([out]).astype({r: "Int32" for r in RULES})


def _cutoffs_at(step: int, plan: dict[str, int | None], turns: dict[str, int]) -> dict[str, int | None]:
    """The cutoffs as they stand after a step: earlier rules are all the way down, later ones off."""
    turn, lowered = divmod(step, STEPS + 1)
    return {r: plan[r] if turns[r] < turn else STEPS - lowered if turns[r] == turn else None for r in RULES}


def learn_cutoffs(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", stratum_column: str = "lang",
                  max_false_rejection: float = 0.05, error_probability: float = 0.05) -> DataFrame:
    """Cutoffs per stratum, learned from labels (id, ``quality`` 1 good or 0 bad).

    With probability 1 - ``error_probability`` the rules reject at most
    ``max_false_rejection`` of the good documents in every stratum at once.
    Strata with too few good labels to show that get no cutoff, and so lose
    no document. Documents that fail the base rules take no part. A document
    labelled both ways counts as good; null ids and labels are left out, and
    a null stratum is the empty one.
    """
    judged = labels.where(F.col("quality").isin(0, 1)).groupBy(F.col(id_column).alias("__id")).agg(F.max("quality").alias("good"))
    planning = F.pmod(F.xxhash64("__id"), F.lit(PLANNING)) == 0
    known = stage_table(
        measured.where(~F.col("base_failed")).select(F.col(id_column).alias("__id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), "shares")
        .join(judged, "__id").select("stratum", "shares", "good", (planning & (F.col("good") == 1)).alias("planning")), "judged")
    counts = (known.where("planning OR good = 0")
              .select("stratum", "good", F.explode(F.map_from_arrays(F.array(*[F.lit(r) for r in RULES]), F.array(*[f"shares.{r}" for r in RULES]))).alias("rule", "share"))
              .groupBy("stratum", "rule", "share").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    columns = ", ".join(f"{r} int, {r}_turn int" for r in RULES)
    plans = stage_table(counts.groupBy("stratum").applyInPandas(_plan, f"stratum string, {columns}"), "rule-plans")

    # The first step that rejects a document; null if none does.
    step = F.least(*[F.when(F.col(f"shares.{r}") >= F.col(r), F.col(f"{r}_turn") * (STEPS + 1) + STEPS - F.col(f"shares.{r}")) for r in RULES])
    tested = F.when(F.col("planning"), 0).otherwise(F.col("good"))
    steps = stage_table(
        known.join(plans, "stratum").withColumn("step", step).groupBy("stratum", *RULES, *[f"{r}_turn" for r in RULES], "step")
        .agg(F.sum(tested).alias("tested"), F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")), "rule-steps")

    def test_plan(rows: pd.DataFrame) -> pd.DataFrame:
        n, lost = int(rows.tested.sum()), int(rows.tested[rows.step.notna()].sum())
        return pd.DataFrame({"least": [binomial_tail(0, n, max_false_rejection)], "whole": [binomial_tail(lost, n, max_false_rejection)]})

    # Strata that no result could let pass, for want of labels, need no part of the error.
    tests = stage_table(steps.groupBy("stratum").applyInPandas(test_plan, "least double, whole double").where(F.col("least") <= error_probability), "plan-tests")
    strata = tests.count()
    waiting, before = max(1, strata), 0
    while waiting != before:
        before = waiting
        waiting = max(1, strata - tests.where(F.col("whole") <= error_probability / waiting).count())
    error = error_probability / waiting

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        n, lost, gain, most, best = int(rows.tested.sum()), 0, 0, 0, None
        for at in rows[rows.step.notna()].sort_values("step").itertuples():
            lost += int(at.tested)
            if binomial_tail(lost, n, max_false_rejection) > error:
                break
            gain += int(at.bad) - GOOD_WEIGHT * int(at.good)
            if gain > most:
                most, best = gain, int(at.step)
        row = rows.iloc[0]
        plan = {r: None if pd.isna(row[r]) else int(row[r]) for r in RULES}
        cutoffs = dict.fromkeys(RULES) if best is None else _cutoffs_at(best, plan, {r: int(row[f"{r}_turn"]) for r in RULES})
        return pd.DataFrame([{"stratum": row.stratum} | cutoffs]).astype({r: "Int32" for r in RULES})

    return stage_table(steps.groupBy("stratum").applyInPandas(choose, f"stratum string, {', '.join(f'{r} int' for r in RULES)}"), "cutoffs")


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum_column: str = "lang") -> DataFrame:
    """``measured`` with ``failed_rule`` (the first rule at or above its cutoff, else null) and ``kept``.

    One row per stratum is joined on; Spark broadcasts it when its files are small.
    """
    measured = measured.drop("failed_rule", "kept")
    limits = cutoffs.select(F.col("stratum").alias("__stratum"), F.struct(*RULES).alias("__limits"))
    joined = measured.join(limits, F.coalesce(measured[stratum_column].cast("string"), F.lit("")) == F.col("__stratum"), "left")
    failed = F.coalesce(*[F.when(F.col(f"shares.{r}") >= F.col(f"__limits.{r}"), F.lit(r)) for r in RULES])
    return (joined.withColumn("failed_rule", failed).withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("__stratum", "__limits"))
