"""Find licences in texts, whole or edited, with one automaton of all licence templates.

A generalised suffix automaton accepts every run of words of every template.
A text streams through it word by word; after each word the automaton holds
the longest run that ends there and stands in some template (the matching
statistics). Runs of ``MIN_RUN`` words or more are then chained: runs that
follow each other both in the text and in a template, at most ``MAX_GAP``
words apart, cover a span of that template together. A span counts from
``MIN_SHARE`` of the template's words on, and of overlapping spans the one
that covers most words.

The templates are a few hundred words and go to the tasks with the code;
every text is read once, where it lies, and no rows are shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame

from regiostat.llm.license_texts import PHRASES, TEMPLATES

# Words of lower-cased UTF-8: letters, digits and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
MIN_RUN = 3
MAX_GAP = 12
MIN_SHARE = 0.75
# Bytes of a text that are split into words at a time.
PIECE = 1 << 20

FOUND = [("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
         ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
         ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())])))]
FOUND_SQL = ("n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, labels array<string>, "
             "score double, spans array<struct<label: string, first: long, last: long, share: double>>")


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text, with A-Z in lower case, in lists that cover about ``PIECE`` bytes each."""
    data, start = text.encode().lower(), 0
    while start < len(data):
        cut = BETWEEN.search(data, start + PIECE)
        stop = cut.start() if cut else len(data)
        yield WORD.findall(data, start, stop)
        start = stop


class TemplateAutomaton:
    """The generalised suffix automaton of all templates and phrases."""

    def __init__(self, templates: list[tuple[str, str]], phrases: list[tuple[str, str]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.labels = [label for label, _ in templates]
        texts = [[w for part in words_of(text) for w in part] for _, text in templates]
        self.sizes = [len(t) for t in texts]
        # Where the runs of a state end: (template, position of the last word).
        places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        named = [[w for part in words_of(text) for w in part] for _, text in phrases]
        for number, text in enumerate([*texts, *named]):
            state = 0
            for at, word in enumerate(text):
                state = self._extend(state, word)
                if number < len(texts):
                    places[state].add((number, at))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.longest[s]):
            places[self.link[state]] |= places[state]
        self.places = [sorted(places[s]) for s in range(len(self.next))]
        ends: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for (label, _), text in zip(phrases, named):
            state = 0
            for word in text:
                state = self.next[state][word]
            ends[state].append((len(text), label))
        # A phrase ends in its own state and in every state whose runs end with it.
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            self.phrases[state] = ends[state] + self.phrases[self.link[state]]

    def _add(self, longest: int, link: int, follow: dict[bytes, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to, cut so that its longest run is one word longer than that of ``state``."""
        old = self.next[state][word]
        if self.longest[old] == self.longest[state] + 1:
            return old
        part = self._add(self.longest[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = part
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state, back = self._add(self.longest[last] + 1, 0, {}), last
        while back >= 0 and word not in self.next[back]:
            self.next[back][word] = state
            back = self.link[back]
        if back >= 0:
            self.link[state] = self._split(back, word)
        return state

    def scan(self, text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, int]]]:
        """(number of words, phrases as (first word, label), longest runs as (last word, length, state))."""
        follow, link, longest, phrases = self.next, self.link, self.longest, self.phrases
        first, state, length, at = follow[0], 0, 0, 0
        found, runs = [], []
        for words in words_of(text):
            for at, word in enumerate(words, at):
                if not state and word not in first:
                    continue
                to = follow[state].get(word)
                if to is None:
                    if length >= MIN_RUN:
                        runs.append((at - 1, length, state))
                    while to is None and state:
                        state = link[state]
                        length = longest[state]
                        to = follow[state].get(word)
                    if to is None:
                        length = 0
                        continue
                state, length = to, length + 1
                if phrases[state]:
                    found += [(at - size + 1, label) for size, label in phrases[state] if size <= length]
            at += bool(words)
        if length >= MIN_RUN:
            runs.append((at - 1, length, state))
        return at, found, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """The template spans that the runs cover, without overlaps, in text order."""
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        ready = []
        for last, length, state in runs:
            for template, end in self.places[state]:
                best = (length, last - length + 1)
                known = chains[template]
                for before, before_end, covered, start in reversed(known):
                    if before < last - length - MAX_GAP:
                        break
                    # Words that the two runs share count once.
                    new = min(length, last - before, end - before_end)
                    if new > 0:
                        best = max(best, (covered + new, start))
                known.append((last, end, *best))
                share = best[0] / self.sizes[template]
                if share >= MIN_SHARE:
                    ready.append((-best[0], -share, best[1], last, template))
        taken: list[tuple[int, int, int, float]] = []
        for _, share, start, last, template in sorted(ready):
            at = bisect(taken, (last, inf))
            if not at or taken[at - 1][1] < start:
                taken.insert(at, (start, last, template, -share))
        return [{"label": self.labels[t], "first": start, "last": last, "share": share} for start, last, t, share in taken]


@lru_cache(maxsize=1)
def template_automaton() -> TemplateAutomaton:
    return TemplateAutomaton(TEMPLATES, PHRASES)


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without their text, with the licences found in it.

    ``n_words`` counts the text's words. ``n_phrases``, ``first_word``,
    ``last_word`` and ``phrase_labels`` tell how often, where (first words,
    from 0) and which fixed phrases stand in the text. ``spans`` are the
    covered parts of templates, ``labels`` those of phrases and spans, sorted,
    and ``score`` is the largest share of a phrase or template that was
    found. A null or empty text has no words and no labels, and null places.
    Input columns of the added names are replaced; repeated rows stay.
    """
    names = {name for name, _ in FOUND}
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c == text_column or c not in names])
    kept = [f for f in docs.schema if f.name != text_column]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = template_automaton()
        for batch in batches:
            rows = []
            for text in batch.column(text_column):
                n, phrases, runs = automaton.scan(text.as_py() or "")
                spans = automaton.spans(runs) if runs else []
                starts = [at for at, _ in phrases]
                by_phrase = {label for _, label in phrases}
                rows.append((n, len(phrases), min(starts, default=None), max(starts, default=None), sorted(by_phrase),
                             sorted(by_phrase | {s["label"] for s in spans}), 1.0 if phrases else max((s["share"] for s in spans), default=0.0), spans))
            columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), FOUND)] if rows else [pa.array([], kind) for _, kind in FOUND]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *columns], [*[f.name for f in kept], *[n for n, _ in FOUND]])

    return docs.mapInArrow(scan, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], FOUND_SQL]))
