"""Remove passages that a smaller document id already holds, byte by byte.

A byte goes when some string of ``length`` bytes that covers it also starts
in a document with a smaller id. The first copy stays. That is the question
a longest-previous-factor array answers: in suffix order, the nearest
suffixes with a smaller document (before and after) are the best earlier
matches, and one of them reaches ``length`` bytes exactly when the
longest-common-prefix interval of that depth holds a smaller document.

One suffix array over a whole corpus can't be built in parallel, so suffixes
are first dealt out by content. Every string of ``length`` bytes owns an
anchor: its ``ANCHOR_BYTES``-gram with the smallest hash. Equal strings own
equal anchors, so

1. blocks ask which of their anchors occur in a second document, and which
   are frequent;
2. strings with a shared anchor go to the anchor's bucket, neighbours with
   the same anchor as one piece of text, equal pieces of a block once.
   Strings of a frequent anchor go one by one to the bucket of their own
   hash instead, so that no bucket gets them all;
3. each bucket sorts its suffixes, finds the intervals and answers which
   strings have an earlier document;
4. blocks cut the covered bytes out of their texts.

Every step is exact; anchors only decide where strings meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regiostat.llm.blocks import (expand, open_block, replies_by_block, shrink, stage_blocks,
                                  text_bytes, total_text)
from regiostat.session import stage_table

ANCHOR_BYTES = 20
# Text per bucket: its anchors, and the strings that share one, fit in a task many times over.
BUCKET_BYTES = 4 << 20
# An anchor with more distinct pieces, added up over blocks, is frequent.
FREQUENT = 1 << 14
# Up to so many runs of an anchor in a block are counted without a look at their text.
_FEW = 8
# Texts are hashed in pieces that stay in the cache.
_PIECE = 1 << 15
# Turns in which a bucket sorts its suffixes; each needs memory for its share only.
_TURNS = 16
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]
_NO_ID = np.iinfo(np.int64).max


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every position, joined up from halves."""
    level, width, step = data.astype(np.uint64) + np.uint64(1), 1, 0
    whole, covered = None, 0
    while True:
        if size & width:
            whole = level if whole is None else whole[:len(whole) - width] * _ODD[5] + level[covered:][:len(whole) - width]
            covered += width
        if covered == size:
            break
        level = level[:-width] * _ODD[step % 5] + level[width:]
        level ^= level >> np.uint64(31)
        width, step = width * 2, step + 1
    whole = (whole ^ (whole >> np.uint64(32))) * _ODD[0]
    return whole ^ (whole >> np.uint64(29))


def string_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes with one anchor: first start, end of starts, anchor hash."""
    gram = min(ANCHOR_BYTES, length)
    grams = length - gram + 1
    inside = np.ones(len(data), bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[max(begin, end - length + 1):end] = False
    firsts, ends, keys = [], [], []
    low = np.uint64(_PIECE * 2 - 1)
    for base in range(0, max(0, len(data) - length + 1), _PIECE):
        part = data[base:base + _PIECE + length - 1]
        hashes = _gram_hashes(part, gram)
        # The smallest hash, and of equal ones the first: place and hash share one number.
        best, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
        while width * 2 <= grams:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < grams:
            best = np.minimum(best[:len(best) - (grams - width)], best[grams - width:])
        anchor = (best & low).astype(np.int64)
        ok = inside[base:base + len(anchor)]
        anchor[~ok] = -1
        starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        stops = np.append(starts[1:], len(anchor))
        real = anchor[starts] >= 0
        starts, stops = starts[real], stops[real]
        firsts.append(starts + base)
        ends.append(stops + base)
        # Anchors have small hashes; a factor spreads them over all buckets.
        keys.append(hashes[anchor[starts]] * _ODD[4] >> np.uint64(16))
    if not firsts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(firsts), np.concatenate(ends), np.concatenate(keys)


class _Block:
    """A block's texts with their runs and document numbers."""

    def __init__(self, payload: bytes, id_column: str, text_column: str, length: int):
        self.table = open_block(payload)
        self.data, self.offsets = text_bytes(self.table, text_column)
        ids = self.table.column(id_column).cast(pa.int64())
        self.ids = pc.fill_null(ids, _NO_ID).to_numpy().astype(np.int64)
        self.length = length
        self.first, self.end, self.key = string_runs(self.data, self.offsets, length)
        self.doc = self.ids[np.searchsorted(self.offsets, self.first, "right") - 1] if len(self.first) else np.empty(0, np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchors in order, whether more than one document here has each, and its number of distinct pieces."""
        order = np.argsort(self.key)
        keys = self.key[order]
        heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
        if not len(heads):
            return keys, np.empty(0, bool), np.empty(0, np.uint32)
        docs = self.doc[order]
        shared = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
        counts = np.diff(np.append(heads, len(keys)))
        many = np.flatnonzero(counts > _FEW)
        if len(many):
            runs = order[np.repeat(counts > _FEW, counts)]
            owner = np.repeat(np.arange(len(many)), counts[many])
            texts = self._text_hashes(runs)
            by_text = np.lexsort((texts, owner))
            new = np.ones(len(runs), bool)
            new[1:] = (np.diff(owner[by_text]) != 0) | (texts[by_text][1:] != texts[by_text][:-1])
            counts[many] = np.bincount(owner[by_text][new], minlength=len(many))
        return keys[heads], shared, counts.astype(np.uint32)

    def _text_hashes(self, runs: np.ndarray) -> np.ndarray:
        """A hash of each run's text."""
        sizes = self.end[runs] - self.first[runs] + self.length - 1
        width = 2 * self.length - min(ANCHOR_BYTES, self.length)
        parts = [_row_hashes(_rows_of(self.data, self.first[runs[i:i + _PIECE]], sizes[i:i + _PIECE], width)) for i in range(0, len(runs), _PIECE)]
        return np.concatenate(parts)

    def select(self, shared: np.ndarray, frequent: np.ndarray) -> None:
        """Keep only the runs whose anchor is shared, and note which are frequent (flags in the order of :meth:`anchors`)."""
        keys = np.unique(self.key)
        number = np.searchsorted(keys, self.key)
        keep = shared[number] if len(keys) else np.empty(0, bool)
        self.frequent = frequent[number[keep]] if len(keys) else keep
        self.first, self.end, self.key, self.doc = (x[keep] for x in (self.first, self.end, self.key, self.doc))

    def pieces(self) -> "_Pieces":
        """The distinct texts of the runs, ordered by bucketable anchor."""
        width = 2 * self.length - min(ANCHOR_BYTES, self.length)
        sizes = self.end - self.first + self.length - 1
        return _Pieces(_rows_of(self.data, self.first, sizes, width), sizes, self.key, self.doc)


def _rows_of(data: np.ndarray, first: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """The given stretches of ``data`` as rows of ``width`` bytes, filled up with zeros."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[first]
    rows[np.arange(width) >= sizes[:, None]] = 0
    return rows


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    found = np.zeros(len(rows), np.uint64)
    for i, word in enumerate(padded.view(np.uint64).T):
        found = (found ^ word) * _ODD[i % 5]
        found ^= found >> np.uint64(29)
    return (found ^ (found >> np.uint64(32))) * _ODD[5]


def _same_as_last(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per row in the given order: does it equal the one before?"""
    same = np.zeros(len(order), bool)
    for at in range(1, len(order), _PIECE):
        near = rows[order[at - 1:at + _PIECE]]
        same[at:at + _PIECE] = (near[1:] == near[:-1]).all(axis=1)
    return same


class _Pieces:
    """Distinct pieces of text with the smallest document that has each."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, keys: np.ndarray, docs: np.ndarray):
        # The anchor leads, so that pieces of one bucket lie together; the size tells zeros from filling.
        lead = np.empty((len(rows), rows.shape[1] + 12), np.uint8)
        lead[:, :8] = keys.astype(">u8").view(np.uint8).reshape(-1, 8)
        lead[:, 8:-4] = rows
        lead[:, -4:] = sizes.astype(">u4").view(np.uint8).reshape(-1, 4)
        order = np.argsort(lead.view(f"S{lead.shape[1]}").reshape(-1), kind="stable")
        heads = np.flatnonzero(~_same_as_last(lead, order))
        del lead
        number = np.zeros(len(order), np.int64)
        number[heads[1:]] = 1
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(number)
        pick = order[heads]
        self.rows, self.sizes, self.keys = rows[pick], sizes[pick], keys[pick]
        self.docs = np.minimum.reduceat(docs[order], heads) if len(heads) else np.empty(0, np.int64)


class _Questions:
    """What a block asks the buckets, by key: its pieces, and those of frequent anchors as single strings."""

    def __init__(self, block: _Block):
        pieces, length = block.pieces(), block.length
        self.pieces, self.starts = pieces, pieces.sizes - length + 1
        self.rows, self.sizes, self.keys, self.docs = pieces.rows, pieces.sizes, pieces.keys, pieces.docs
        self.cut = np.zeros(len(pieces.sizes), bool)
        self.cut[pieces.of[block.frequent]] = True
        if not self.cut.any():
            return
        cut, whole = np.flatnonzero(self.cut), np.flatnonzero(~self.cut)
        self.owner = np.repeat(cut, self.starts[cut])
        step = np.arange(len(self.owner)) - np.repeat(np.cumsum(self.starts[cut]) - self.starts[cut], self.starts[cut])
        texts = np.lib.stride_tricks.sliding_window_view(pieces.rows, length, axis=1)[self.owner, step]
        self.strings = _Pieces(texts, np.full(len(texts), length), _row_hashes(texts) >> np.uint64(16), pieces.docs[self.owner])
        del texts
        keys = np.concatenate((pieces.keys[whole], self.strings.keys))
        self.order = np.argsort(keys, kind="stable")
        filled = np.zeros((len(self.strings.rows), pieces.rows.shape[1]), np.uint8)
        filled[:, :length] = self.strings.rows
        self.rows = np.concatenate((pieces.rows[whole], filled))[self.order]
        self.sizes = np.concatenate((pieces.sizes[whole], self.strings.sizes))[self.order]
        self.docs = np.concatenate((pieces.docs[whole], self.strings.docs))[self.order]
        self.keys = keys[self.order]

    def by_piece(self, answers: np.ndarray) -> np.ndarray:
        """The answers to all questions as one flag for each string of each piece."""
        if not self.cut.any() or not len(answers):
            return answers
        counts = self.sizes - (self.strings.rows.shape[1] - 1)
        begin = np.empty(len(counts), np.int64)
        begin[self.order] = np.cumsum(counts) - counts
        starts = self.starts[~self.cut]
        step = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
        single = np.repeat(self.cut, self.starts)
        found = np.empty(len(single), bool)
        found[~single] = answers[np.repeat(begin[:len(starts)], starts) + step]
        found[single] = answers[begin[len(starts) + self.strings.of]] | (self.pieces.docs[self.owner] > self.strings.docs[self.strings.of])
        return found


def _bits(flags: np.ndarray) -> bytes:
    return shrink(np.packbits(flags))


def _flags(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(expand(data, np.uint8), count=count).astype(bool)


def _split(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted 48-bit keys."""
    edges = (np.arange(buckets + 1, dtype=object) << 48) // buckets
    return np.searchsorted(keys, np.array([int(x) for x in edges], np.uint64))


def earlier_strings(rows: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Per row and start: does the string of ``length`` bytes also start in a smaller document?

    Sorts the strings (suffixes cut at ``length``); neighbours with a common
    prefix of ``length`` form an interval, and a string has a previous or
    next smaller document within reach when its interval's smallest is smaller.
    """
    starts = rows.shape[1] - length + 1
    real = np.arange(starts) < (sizes - length + 1)[:, None]
    found = np.zeros(real.shape, bool)
    if not real.any():
        return found
    views = np.lib.stride_tricks.sliding_window_view(rows, length, axis=1)
    # Suffixes with different first bytes never share an interval, so they are sorted in turns.
    turn = np.zeros(real.shape, np.uint8)
    for i in range(min(length, 4)):
        turn = turn * np.uint8(31) + rows[:, i:i + starts]
    turn %= _TURNS
    for part in range(_TURNS):
        row, start = np.nonzero(real & (turn == part))
        if not len(row):
            continue
        strings, owner = views[row, start], docs[row]
        order = np.argsort(strings.view(f"S{length}").reshape(-1))
        heads = np.flatnonzero(~_same_as_last(strings, order))
        smallest = np.minimum.reduceat(owner[order], heads)
        earlier = np.repeat(smallest, np.diff(np.append(heads, len(order)))) < owner[order]
        found[row[order[earlier]], start[order[earlier]]] = True
    return found


def remove_earlier_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         length: int = 50, as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a smaller document.

    Returns the rows of ``docs`` with all their columns; the text column
    becomes binary and holds the remaining bytes in order (or, with
    ``as_text``, stays text, without characters that lost a part), and ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs) are added, replacing
    input columns of those names. Strings never cross documents and are
    judged on the input. A null text counts as empty. Rows with the same id
    are one document for the order, so neither removes from the other; null
    ids come after all others. No rows give no rows.
    """
    added = ["n_bytes", "n_removed", "n_spans"]
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c not in added])
    blocks = stage_blocks(docs, text_column)
    buckets = max(1, -(-total_text(blocks) // BUCKET_BYTES))
    most = FREQUENT

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch["block"].to_pylist(), batch["payload"], strict=True):
                keys, shared, counts = _Block(payload.as_buffer(), id_column, text_column, length).anchors()
                yield from _parcels(number, _split(keys, buckets), lambda a, b: {
                    "keys": shrink(np.diff(keys[a:b], prepend=np.uint64(0))), "shared": _bits(shared[a:b]), "counts": shrink(counts[a:b])})

    def answer_anchors(table: pa.Table) -> pa.Table:
        sent = [np.cumsum(expand(x.as_py(), np.uint64), dtype=np.uint64) for x in table["keys"]]
        shared = [_flags(x.as_py(), len(k)) for x, k in zip(table["shared"], sent, strict=True)]
        pieces = np.concatenate([expand(x.as_py(), np.uint32) for x in table["counts"]])
        keys, number, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        frequent = np.bincount(number, pieces, len(keys)) > most
        known = counts > 1
        known[number[np.concatenate(shared)]] = True
        return _replies(table, np.stack((known, frequent), axis=1)[number].reshape(-1), [2 * len(k) for k in sent])

    anchors = blocks.select("block", "payload").mapInArrow(ask_anchors, "bucket int, block long, keys binary, shared binary, counts binary")
    shared = stage_table(anchors.groupBy("bucket").applyInArrow(answer_anchors, _REPLY), "shared-anchors")

    def ask_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, replies in zip(batch["block"].to_pylist(), batch["payload"], batch["replies"], strict=True):
                block = _selected(payload, replies, id_column, text_column, length)
                asked = _Questions(block)
                texts = asked.rows[np.arange(asked.rows.shape[1]) < asked.sizes[:, None]]
                ends = np.concatenate(([0], np.cumsum(asked.sizes)))
                yield from _parcels(number, _split(asked.keys, buckets), lambda a, b: {
                    "texts": shrink(texts[ends[a]:ends[b]]), "sizes": shrink(asked.sizes[a:b].astype(np.uint32)),
                    "docs": shrink(asked.docs[a:b])})

    def answer_strings(table: pa.Table) -> pa.Table:
        sizes = [expand(x.as_py(), np.uint32).astype(np.int64) for x in table["sizes"]]
        texts = np.concatenate([expand(x.as_py(), np.uint8) for x in table["texts"]])
        docs_ = np.concatenate([expand(x.as_py(), np.int64) for x in table["docs"]])
        size = np.concatenate(sizes)
        width = 2 * length - min(ANCHOR_BYTES, length)
        rows = _rows_of(texts, np.cumsum(size) - size, size, width)
        pieces = _Pieces(rows, size, np.zeros(len(size), np.uint64), docs_)
        found = earlier_strings(pieces.rows, pieces.sizes, pieces.docs, length)[pieces.of]
        found |= (docs_ > pieces.docs[pieces.of])[:, None]
        real = np.arange(found.shape[1]) < (size - length + 1)[:, None]
        return _replies(table, found[real], [int((s - length + 1).sum()) for s in sizes])

    strings = (replies_by_block(blocks, shared).select("block", "payload", "replies")
               .mapInArrow(ask_strings, "bucket int, block long, texts binary, sizes binary, docs binary"))
    found = strings.groupBy("bucket").applyInArrow(answer_strings, _REPLY)
    both = shared.selectExpr("block", "bucket", "data").unionByName(found.selectExpr("block", f"bucket + {buckets} AS bucket", "data"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, replies in zip(batch["payload"], batch["replies"], strict=True):
                replies = replies.as_py() or []
                block = _selected(payload, [r for r in replies if r["bucket"] < buckets], id_column, text_column, length)
                questions = _Questions(block)
                pieces = questions.pieces
                asked = np.concatenate(([0], np.cumsum(questions.starts)))
                answers = questions.by_piece(_ordered([r for r in replies if r["bucket"] >= buckets]))
                del questions
                begins = np.zeros(len(block.data), np.int8)
                for low in range(0, len(block.first) if len(answers) else 0, _PIECE):
                    first, of = block.first[low:low + _PIECE], pieces.of[low:low + _PIECE]
                    own = block.end[low:low + _PIECE] - first
                    run = np.repeat(np.arange(len(own)), own)
                    step = np.arange(len(run)) - np.repeat(np.cumsum(own) - own, own)
                    hit = answers[asked[of[run]] + step] | (block.doc[low:low + _PIECE] > pieces.docs[of])[run]
                    begins[(first[run] + step)[hit]] = 1
                covered = begins.copy()
                covered[length:] -= begins[:-length]
                gone = np.cumsum(covered, dtype=np.int32) > 0
                yield from _without(block, gone, text_column, as_text)

    fields = [f"`{f.name}` {'binary' if f.name == text_column and not as_text else f.dataType.simpleString()}" for f in docs.schema]
    schema = ", ".join(fields + [f"{c} long" for c in added])
    return replies_by_block(blocks, both).select("payload", "replies").mapInArrow(cut, schema)


_REPLY = "block long, bucket int, data binary"


def _parcels(number: int, edges: np.ndarray, pack) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that has something to ask."""
    rows = [{"bucket": i, "block": number, **pack(a, b)}
            for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) if b > a]
    if rows:
        names = list(rows[0])
        types = [pa.int32(), pa.int64()] + [pa.binary()] * (len(names) - 2)
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)


def _replies(table: pa.Table, flags: np.ndarray, counts: list[int]) -> pa.Table:
    """Flags cut up again by parcel."""
    ends = np.cumsum(counts)
    parts = [_bits(flags[e - c:e]) + int(c).to_bytes(8, "little") for e, c in zip(ends, counts, strict=True)]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "data": pa.array(parts, pa.binary())})


def _ordered(replies: list[dict]) -> np.ndarray:
    """A block's answers, bucket after bucket, which is the order it asked in."""
    parts = [_flags(r["data"][:-8], int.from_bytes(r["data"][-8:], "little")) for r in replies]
    return np.concatenate(parts) if parts else np.empty(0, bool)


def _selected(payload, replies, id_column: str, text_column: str, length: int) -> _Block:
    block = _Block(payload.as_buffer(), id_column, text_column, length)
    replies = replies if isinstance(replies, list) else replies.as_py() or []
    block.select(*_ordered(replies).reshape(-1, 2).T)
    return block


def _running(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, the end included; a block has under 2^31 bytes."""
    sums = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, dtype=np.int32, out=sums[1:])
    return sums


def _without(block: _Block, gone: np.ndarray, text_column: str, as_text: bool) -> Iterator[pa.RecordBatch]:
    """The block's rows with the remaining bytes as text, and what was removed."""
    offsets = block.offsets
    sums = _running(gone)
    removed = sums[offsets[1:]] - sums[offsets[:-1]]
    begins = gone & ~np.concatenate(([False], gone[:-1]))
    # A run that goes on over a text's first byte belongs to two texts.
    inner = offsets[:-1][np.diff(offsets) > 0]
    begins[inner] = gone[inner]
    places = offsets - sums[offsets]
    del sums
    runs = _running(begins)[offsets]
    kept = block.data[~gone]
    text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(kept)]).cast(pa.binary())
    if as_text:
        text = pa.array([t.as_py().decode("utf-8", "ignore") for t in text], pa.string())
    table = block.table.set_column(block.table.column_names.index(text_column), text_column, text)
    for name, values in (("n_bytes", np.diff(offsets)), ("n_removed", removed), ("n_spans", np.diff(runs))):
        table = table.append_column(name, pa.array(values, pa.int64()))
    yield from table.to_batches(max_chunksize=2000)
