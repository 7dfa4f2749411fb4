"""Byte-level BPE by dynamic programming over prefixes, exact to the id.

BPE merges a word's pieces by rank. The same ids follow without merging:
the encoding of a prefix ends in exactly one last token, namely the token
that ends there and is compatible with the last token of what stands before
it. Two neighbours are compatible if merging by rank would not have joined
pieces across their border. So one pass over a word, with an automaton that
reports all tokens ending at each byte, stores the last token of every
prefix, and following these back from the end gives the ids.

Texts are cut before single spaces first. Words repeat, so the ids of a cut
are remembered, up to twice ``REMEMBERED`` of them in a process.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern of the byte-level pre-tokenizer.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 120_000
_NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """What a tokenizer file says: bytes of each id, merges by rank, and special tokens."""

    def __init__(self, text: str):
        told = json.loads(text)
        letter = byte_letters()
        if told["model"]["type"] != "BPE" or told["pre_tokenizer"]["type"] != "ByteLevel" or told["pre_tokenizer"]["add_prefix_space"] or told["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        names = {name: i for name, i in told["model"]["vocab"].items() if name not in self.special}
        self.bytes_of = {i: bytes(letter[c] for c in name) for name, i in names.items()}
        self.all_bytes = self.bytes_of | {i: name.encode() for name, i in self.special.items()}
        self.merges = []
        for merge in told["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges.append((names[left], names[right], names[left + right]))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None


class PrefixEncoder:
    """Encodes one word (bytes) by the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = {}
        self.born = {}
        for r, (a, b, whole) in enumerate(vocabulary.merges):
            if whole not in self.parts:
                self.parts[whole], self.born[whole] = (a, b), r
        self.known: dict[tuple[int, int], bool] = {}
        self.spines: tuple[dict, dict] = ({}, {})
        own = {i for i in vocabulary.bytes_of if i not in self.parts}
        for a, b, whole in vocabulary.merges:
            # Merging its bytes gives a token only if nothing joins across its parts before they do.
            if a in own and b in own and self.joined(a, b) == (a, b):
                own.add(whole)
        self.automaton = ahocorasick.Automaton()
        for i in own:
            self.automaton.add_word(vocabulary.bytes_of[i].decode("latin-1"), (len(vocabulary.bytes_of[i]), i))
        self.automaton.make_automaton()

    def border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stand at a token's last (side 1) or first (0) byte in turn, with the rank that ends each."""
        found = self.spines[side].get(token)
        if found is None:
            found, piece, ends = [], token, _NEVER
            while True:
                found.append((piece, ends))
                if piece not in self.parts:
                    break
                ends, piece = self.born[piece], self.parts[piece][side]
            found.reverse()
            self.spines[side][token] = found
        return found

    def joined(self, left: int, right: int) -> tuple[int, int] | None:
        """The pieces that merging by rank joins across the border of two tokens, or None."""
        ahead, behind = self.border(left, 1), self.border(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = ahead[i], behind[j]
            rank = self.rank.get((x, y), _NEVER)
            # Of equal ranks the merge further left goes first.
            if rank < x_ends and rank <= y_ends and rank < _NEVER:
                return x, y
            if x_ends == y_ends == _NEVER:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def compatible(self, left: int, right: int) -> bool:
        pair = left, right
        found = self.known.get(pair)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[pair] = self.joined(left, right) is None
        return found

    def __call__(self, word: bytes) -> list[int]:
        last: list[int | None] = [None] * (len(word) + 1)
        size = [0] * (len(word) + 1)
        known = self.known
        for end, (length, token) in self.automaton.iter(word.decode("latin-1")):
            end += 1
            if last[end] is None:
                if length != end:
                    before = last[end - length]
                    if before is None:
                        continue
                    fits = known.get((before, token))
                    if not (self.compatible(before, token) if fits is None else fits):
                        continue
                last[end], size[end] = token, length
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= size[end]
        ids.reverse()
        return ids


class Remembered(dict):
    """Results of a function by its argument. When full, what was not asked for lately goes."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) < 40:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class TextEncoder:
    """Whole texts to ids (little-endian, 4 bytes each)."""

    cuts = re.compile(r" (?=\S)")
    words = regex.compile(WORDS)

    def __init__(self, vocabulary: Vocabulary, encode_word: Callable[[bytes], list[int]]):
        self.vocabulary = vocabulary
        self.of_word = Remembered(lambda word: b"".join([i.to_bytes(4, "little") for i in encode_word(word.encode())]))
        self.of_cut = Remembered(lambda cut: self.encode_cut(" " + cut))

    def encode_cut(self, cut: str) -> bytes:
        return b"".join(map(self.of_word.__getitem__, self.words.findall(cut)))

    def encode(self, text: str) -> bytes:
        special = self.vocabulary.special_pattern
        parts = special.split(text) if special and special.search(text) else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(self.vocabulary.special[part].to_bytes(4, "little"))
            elif part:
                first, *rest = self.cuts.split(part)
                found.append(self.encode_cut(first))
                found.extend(map(self.of_cut.__getitem__, rest))
        return b"".join(found)


@lru_cache(maxsize=2)
def prefix_text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder for a tokenizer file's content; a process builds it once."""
    vocabulary = Vocabulary(tokenizer)
    return TextEncoder(vocabulary, PrefixEncoder(vocabulary))


def tokenizer_file(path: str | None = None) -> str:
    """Content of a tokenizer file (default: byte_bpe_50k.json in the folder TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def with_column(docs: DataFrame, name: str, kind: str, source: str, convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with a column made from another, batch by batch; an input column of that name is replaced."""
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c != name])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, convert(part.column(source))], [*part.schema.names, name])

    return docs.mapInArrow(add, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema], f"`{name}` {kind}"]))


def encode_texts(docs: DataFrame, text_column: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole text, 4 little-endian bytes each.

    The ids are those of the tokenizers library without added special tokens;
    a special token's own string in a text becomes its id. A null text is
    empty. The vocabulary, whose size is fixed, goes to the tasks with the code.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def encode(texts: pa.Array) -> pa.Array:
        encoder = prefix_text_encoder(shared.value)
        return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return with_column(docs, "token_ids", "binary", text_column, encode)


def decode_tokens(encoded: DataFrame, ids_column: str = "token_ids", tokenizer_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the text of its ids, special tokens included.

    Ids without a token add nothing; bytes that are no UTF-8 become U+FFFD. Null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer_path))

    def decode(column: pa.Array) -> pa.Array:
        tokens = _token_list(shared.value)
        return pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(ids.as_py() or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in column], pa.string())

    return with_column(encoded, "decoded", "string", ids_column, decode)


class _Tokens(dict):
    def __missing__(self, _: int) -> bytes:
        return b""


@lru_cache(maxsize=2)
def _token_list(tokenizer: str) -> dict[int, bytes]:
    return _Tokens(Vocabulary(tokenizer).all_bytes)
