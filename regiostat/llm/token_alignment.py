"""Align the tokens of two tokenizers, and count which ids stand for each other across a corpus.

Both tokenizers cut a text into byte ranges. Where they both cut, a group of
tokens ends; the ids of one group are linked. Most groups hold one token of
each side with the same bytes. For these the partner is known beforehand: an
array gives every id of the first tokenizer the id of the second with its
bytes. Such pairs are counted in vectors as long as the vocabulary. Only the
other, irregular pairs are shuffled, once for each block of documents that
has them, and their corpus-wide counts come back to the blocks the same way.

Neither tokenizer has tokens that go on beyond a single space between words,
so texts are aligned word by word, and a process remembers the words it saw.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.bpe import Vocabulary, tokenizer_file
from regiostat.llm.slack_packing import RankEncoder
from regiostat.session import stage_table

BLOCK_BYTES = 8 << 20
REMEMBERED = 150_000
SPACE = "▁"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ADDED = [*COUNTS, "n_best", "count_sum", "groups"]
_FIELD = 40


def piece_model(path: str | None = None) -> bytes:
    """Content of a piece model (default: piece_bpe_32k.model in the folder TOKENIZER_DIR names)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_bytes(piece: str) -> bytes:
    """What a piece stands for in a text."""
    return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", piece) else piece.replace(SPACE, " ").encode()


class Aligner:
    """Aligns words of a byte-level BPE (a) and a piece model (b); remembers what it aligned."""

    # Both tokenizers cut at a space that stands alone between two characters.
    lone_space = re.compile(r"(?<=\S) (?=\S)")
    not_alone = re.compile(r"\s\s|\s\Z")

    def __init__(self, vocabulary_file: str, model: bytes):
        vocabulary = Vocabulary(vocabulary_file)
        self.a, self.b = RankEncoder(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that go on beyond a space are not supported")
        self.a_bytes, self.b_bytes = vocabulary.bytes_of, [piece_bytes(p) for p in pieces]
        self.b_size = len(pieces)
        self.a_length, self.b_length = {i: len(b) for i, b in self.a_bytes.items()}, [*map(len, self.b_bytes)]
        self.same = np.full(max(vocabulary.all_bytes) + 1, -1, np.int64)
        # Of pieces with equal bytes the last one counts: single bytes come first in a vocabulary and are rarely used.
        by_bytes = {b: i for i, b in enumerate(self.b_bytes)}
        for i, b in self.a_bytes.items():
            self.same[i] = by_bytes.get(b, -1)
        self.known: dict[str, tuple[int, bytes, bytes] | None] = {}
        self.older: dict[str, tuple[int, bytes, bytes] | None] = {}

    def align_word(self, word: str, b: list[int], plain: bool) -> tuple[int, bytes, bytes] | None:
        """(counts of tokens, groups and links side by side, codes of all links, groups as text) of space + word; None if the bytes differ.

        ``plain`` says that white space never stands beside white space.
        """
        text = " " + word
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            return None
        a = self.a.plain.encode_ordinary(text) if plain else np.frombuffer(self.a.encode_ordinary(text), "<u4").tolist()
        a_length, b_length, size = self.a_length, self.b_length, self.b_size
        groups, links = [], []
        i = j = i_start = j_start = a_end = b_end = 0
        for i, x in enumerate(a, 1):
            a_end += a_length[x]
            while b_end < a_end:
                b_end += b_length[b[j]]
                j += 1
            if a_end == b_end:
                if i - i_start == 1 == j - j_start:
                    y = b[j_start]
                    links.append(x * size + y)
                    groups.append(f"{x}|{y}")
                else:
                    own, other = a[i_start:i], b[j_start:j]
                    links += [x * size + y for x in own for y in other]
                    groups.append(",".join(map(str, own)) + "|" + ",".join(map(str, other)))
                i_start, j_start = i, j
        counts = len(a) | len(b) << _FIELD | len(groups) << 2 * _FIELD | len(links) << 3 * _FIELD
        return counts, array("q", links).tobytes(), ";".join(groups).encode()

    def align(self, text: str) -> tuple[list[int], np.ndarray, bytes] | None:
        """(numbers of tokens, groups and links, codes of all links, groups as text); None for a text without tokens."""
        if not text:
            return None
        plain = not self.not_alone.search(" " + text)
        words = text.split(" ") if plain else self.lone_space.split(text)
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        known, found = self.known, {}
        new = []
        for word in set(words).difference(known):
            if word in self.older:
                known[word] = self.older[word]
            else:
                new.append(word)
        for word, pieces in zip(new, self.b.encode(new, num_threads=1)):
            (known if len(word) < 60 and len(known) < 2 * REMEMBERED else found)[word] = self.align_word(word, pieces, plain)
        parts = [known[w] if w in known else found[w] for w in words] if found else list(map(known.__getitem__, words))
        if None in parts:
            return None
        counts, codes, groups = zip(*parts)
        total = sum(counts)
        return ([total >> _FIELD * k & (1 << _FIELD) - 1 for k in range(4)], np.frombuffer(b"".join(codes), np.int64), b";".join(groups))


@lru_cache(maxsize=1)
def aligner(vocabulary_file: str, model: bytes) -> Aligner:
    """The aligner for the content of two tokenizer files; a process builds it once."""
    return Aligner(vocabulary_file, model)


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def align_tokenizers(docs: DataFrame, text_column: str = "text", digest_groups: bool = False,
                     vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """The rows of ``docs`` without their text, with the alignment of its tokens.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    linked occurrences. The count of an id pair is the number of rows that
    link it: ``count_sum`` adds this up over a text's links, and ``n_best``
    tells how many of them have the highest count of their first id.
    ``groups`` lists the ids, like ``a1,a2|b1;a3|b2,b3``; with
    ``digest_groups`` only the SHA-256 of that text is kept, in hex, which
    saves most of the space. A text that is null or empty, or that the tokens
    don't spell byte by byte, has zeros and ''. Input columns of the added
    names are replaced; repeated rows count each.
    """
    session = docs.sparkSession
    files = session.sparkContext.broadcast((tokenizer_file(vocabulary_path), piece_model(model_path)))
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c == text_column or c not in ADDED])
    kept = [f for f in docs.schema if f.name != text_column]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files.value)
        number = TaskContext.get().partitionId() << 32
        waiting, rows, held = [], [], 0

        def block() -> pa.RecordBatch:
            others = pa.Table.from_batches(waiting).combine_chunks()
            counts, codes, times, groups = zip(*rows)
            sizes = np.cumsum([0, *map(len, codes)]).astype(np.int64)
            # A code occurs once for each document here, so this counts documents.
            pairs, at, documents = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
            regular = own.same[pairs // own.b_size] == pairs % own.b_size
            vector = np.zeros(len(own.same), np.int32)
            vector[pairs[regular] // own.b_size] = documents[regular]
            table = others
            for name, values in zip(COUNTS, zip(*counts)):
                table = table.append_column(name, pa.array(values, pa.int64()))
            table = (table.append_column("groups", pa.array(groups, pa.string()))
                     .append_column("__links", pa.LargeListArray.from_arrays(sizes, at.astype(np.uint32)))
                     .append_column("__times", pa.LargeListArray.from_arrays(sizes, np.concatenate(times).astype(np.uint32))))
            return pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "payload": pa.array([_packed(table)], pa.binary()),
                "pairs": pa.array([pairs], pa.list_(pa.int64())), "irregular": pa.array([pairs[~regular]], pa.list_(pa.int64())),
                "documents": pa.array([documents[~regular]], pa.list_(pa.int64())), "regular": pa.array([vector], pa.list_(pa.int32()))})

        for batch in batches:
            texts, others, start = batch.column(text_column), batch.select([f.name for f in kept]), 0
            for i, text in enumerate(texts):
                text = text.as_py() or ""
                found = own.align(text)
                if found:
                    codes, times = np.unique(found[1], return_counts=True)
                    rows.append((found[0], codes, times, hashlib.sha256(found[2]).hexdigest() if digest_groups else found[2].decode()))
                else:
                    rows.append(([0] * 4, np.empty(0, np.int64), np.empty(0, np.int64), ""))
                held += len(text) + 100
                if held >= BLOCK_BYTES:
                    waiting.append(others.slice(start, i + 1 - start))
                    yield block()
                    number, waiting, rows, held, start = number + 1, [], [], 0, i + 1
            if start < batch.num_rows:
                waiting.append(others.slice(start))
        if rows:
            yield block()

    blocks = stage_table(docs.select(*[f"`{f.name}`" for f in kept], f"`{text_column}`").mapInArrow(
        count, "block long, payload binary, pairs array<long>, irregular array<long>, documents array<long>, regular array<int>"), "aligned-blocks")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.asarray(v.values, np.int64) for b in batches for v in b.column(0)), np.zeros(1, np.int64))
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": ids, "n": total[ids]})

    b_size = sentencepiece.SentencePieceProcessor(model_proto=files.value[1]).get_piece_size()
    asked = blocks.select("block", F.inline(F.arrays_zip(F.col("irregular").alias("pair"), F.col("documents").alias("n"))))
    counts = stage_table(asked.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    # At most one row for each id of the vocabulary.
    regular = blocks.select("regular").mapInArrow(add_up, "a long, n long").groupBy("a").agg(F.sum("n")).collect()
    highest = counts.groupBy(F.floor(F.col("pair") / b_size)).agg(F.max("count")).collect()
    vectors = session.sparkContext.broadcast(tuple({int(a): int(n) for a, n in rows} for rows in (regular, highest)))
    replies = asked.join(counts, "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "count"))).alias("replies"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*files.value)
        of_regular, best = np.zeros(len(own.same), np.int64), np.zeros(len(own.same), np.int64)
        for vector, told in zip((of_regular, best), vectors.value):
            vector[list(told)] = list(told.values())
        best = np.maximum(of_regular, best)
        for batch in batches:
            for payload, pairs, replied in zip(batch.column("payload"), batch.column("pairs"), batch.column("counts")):
                table = pa.ipc.open_stream(payload.as_buffer()).read_all().combine_chunks()
                pairs = np.asarray(pairs.values, np.int64)
                first = pairs // own.b_size
                count = of_regular[first]
                if replied.is_valid:
                    # Replies come in the order of the pairs.
                    count[own.same[first] != pairs % own.b_size] = np.asarray(replied.values, np.int64)
                links, times = (table.column(n).combine_chunks() for n in ("__links", "__times"))
                links, times = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (links, times))
                offsets, at, many = np.asarray(links.offsets), np.asarray(links.values), np.asarray(times.values).astype(np.int64)
                table = (table.drop_columns(["__links", "__times", "groups"]).append_column("n_best", pa.array(_sums(many * (count == best[first])[at], offsets)))
                         .append_column("count_sum", pa.array(_sums(many * count[at], offsets))).append_column("groups", table.column("groups")))
                yield from table.to_batches()

    answered = blocks.select("block", "payload", "pairs").join(replies.select("block", F.col("replies.count").alias("counts")), "block", "left")
    fields = [*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *[f"{c} {'string' if c == 'groups' else 'long'}" for c in ADDED]]
    return answered.select("payload", "pairs", "counts").mapInArrow(finish, ", ".join(fields))
