import random
import re

from regiostat.llm import license_scan
from regiostat.llm.license_scan import TemplateAutomaton, scan_licenses, template_automaton
from regiostat.llm.license_texts import PHRASES, TEMPLATES

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_matching_statistics_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(license_scan, "MIN_RUN", 1)
    monkeypatch.setattr(license_scan, "PIECE", 5)
    rng = random.Random(3)
    for _ in range(200):
        texts = ["".join(rng.choice("ab c") for _ in range(rng.randint(1, 14))).replace("", " ") for _ in range(3)]
        templates = [plain_words(t) for t in texts]
        phrases = [("p", "a b"), ("q", "b"), ("r", "b a b")]
        automaton = TemplateAutomaton([("x", t) for t in texts], phrases)
        words = [rng.choice("abcd") for _ in range(30)]
        n, found, runs = automaton.scan(" ".join(words))
        assert n == len(words)
        assert sorted(found) == sorted((i, label) for label, p in phrases for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        known = {tuple(t[i:j]) for t in [*templates, *[p.split() for _, p in phrases]] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        longest = [max((k for k in range(i + 2) if not k or tuple(words[i + 1 - k:i + 1]) in known), default=0) for i in range(len(words))]
        assert [(at, size) for at, size, _ in runs] == [(i, k) for i, k in enumerate(longest) if k and (i + 1 == len(words) or longest[i + 1] <= k)]
        for at, size, state in runs:
            places = {(t, i + size - 1) for t, text in enumerate(templates) for i in range(len(text)) if text[i:i + size] == words[at + 1 - size:at + 1]}
            assert set(automaton.places[state]) == places


def test_every_template_is_found_whole_and_edited():
    rng = random.Random(5)
    automaton = template_automaton()
    for label, text in TEMPLATES:
        words = text.split()
        edited = [w for i, w in enumerate(words) for w in ([w, "(really)"] if i % 17 == 9 else [w])]
        for body in (words, edited):
            filler = [rng.choice(["the", "software", "of", "zebra", "license"]) for _ in range(40)]
            _, _, runs = automaton.scan(" ".join([*filler, "zebra", *body, "zebra", *filler]))
            spans = automaton.spans(runs)
            assert [s["label"] for s in spans] == [label], (label, spans)
            assert spans[0]["first"] >= 38 and spans[0]["share"] >= 0.75


def test_rows_of_any_kind(spark):
    texts = [None, "", "  ..", "Nothing here but the license of the software", "© ALL RIGHTS  reserved. all-rights/reserved!",
             "Licensed under CC BY-NC 4.0.", "x " * 600_000 + "Released under the MIT License.", "ÀLL RIGHTS RESERVED"]
    rows = [(i, t, "kept", 5) for i, t in enumerate(texts)] + [(4, texts[4], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string, other int").repartition(3)
    found = scan_licenses(docs)
    assert found.columns[:2] == ["doc_id", "other"] and "text" not in found.columns
    got = found.collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        words, r = plain_words(text or ""), by_id[i]
        places = [(at, label) for label, p in PHRASES for at in range(len(words)) if words[at:at + len(p.split())] == p.split()] if len(words) < 1000 else []
        assert (r.n_words, r.n_phrases) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.phrase_labels == sorted({label for _, label in places})
    assert by_id[5].labels == ["cc-by", "cc-by-nc"] and by_id[6].labels == ["mit"] and by_id[3].labels == []
    assert by_id[6].spans[0].first == 600_000 and by_id[4].score == 1.0 and by_id[3].score == 0.0
    assert scan_licenses(docs.limit(0)).count() == 0
