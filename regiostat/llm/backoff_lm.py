"""Score texts with a backoff automaton of the corpus's one-, two- and three-word sequences.

The states are what was read last: two words, one word, or nothing (the root).
A state has an arc for each word that follows it in the training texts, with
the smoothed probability of that word, and leads to the longest sequence known
then. For any other word its failure arc leads to the state without the first
of its words, at the cost of backing off. The root knows every word. A text is
read once from left to right, and the weights of the arcs taken add up.

- Single words: counts with absolute discounting. What is taken off each known
  word (from the number of words seen once and twice) is the share of unknown ones.
- After a state h, with p the probability in the state that h fails to:
  ``(count(h w) + strength * p(w)) / (count(h) + strength)``.

The automaton of a whole corpus fits no task. A block of texts asks for the
corpus counts of the sequences it holds, each once, and builds from them every
state and arc that its texts can reach. All training texts are counted,
whatever their number. Sequences are told apart by 56 bits of a hash: among
10 billion distinct ones, about one in 7 million shares its count with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.blocks import expand, open_block, replies_by_block, shrink, stage_blocks, total_text
from regiostat.session import stage_table

BUCKET_BYTES = 8 << 20
# Weight of the next shorter state's probabilities after one word and after two, in tokens.
STRENGTHS = 400.0, 8.0
BASE_ADD = 0.1
# Words of a sequence, at most.
ORDER = 3
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_END = b" "  # no word, as it is white space


def _joined_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of sequences from those of all words but the last, and of the last."""
    mixed = (before ^ np.uint64(0x5851F42D4C957F2D)) * _FACTORS[0] + words
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _FACTORS[1]
    # 56 bits are a byte shorter to send.
    return (mixed ^ (mixed >> np.uint64(29))) & np.uint64(~0xFF & (1 << 64) - 1)


class TokenBlock:
    """A block's texts as one row of numbered tokens, with its distinct sequences of one to three words.

    For each length, ``keys`` has the sorted hashes of the sequences, ``ends``
    the places where one ends, ``number`` which one that is, and ``first`` the
    place where each ends first.
    """

    def __init__(self, payload, text_column: str, held_out_column: str):
        self.table = open_block(payload.as_buffer())
        rows = self.table.num_rows
        texts = self.table[text_column].combine_chunks() if rows else pa.array([], pa.string())
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "").cast(pa.string())))
        words, text_of = split.flatten(), pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
        real = pc.greater(pc.binary_length(words), 0)
        words, text_of = words.filter(real).dictionary_encode(), text_of[real.to_numpy(zero_copy_only=False)]
        names = [*words.dictionary.cast(pa.binary()).to_pylist(), _END]
        sizes = np.bincount(text_of, minlength=rows) + 1
        self.begins = np.cumsum(sizes) - sizes
        tokens = np.full(len(text_of) + rows, len(names) - 1, np.int64)
        tokens[np.arange(len(text_of)) + text_of] = words.indices.to_numpy(zero_copy_only=False)
        trains = ~pc.fill_null(self.table[held_out_column], False).to_numpy().astype(bool) if rows else np.empty(0, bool)
        self.trains = np.repeat(trains, sizes)

        word_keys, word_of = np.unique(np.array([xxhash.xxh3_64_intdigest(n) for n in names], np.uint64), return_inverse=True)
        self.tokens, self.end = word_of[tokens], int(word_of[-1])
        every = np.arange(len(tokens))
        self.keys, self.ends, self.number, self.first = [word_keys], [every], [self.tokens], [every[:0]]
        # The end token stands before the first word, and nothing before that: no text goes on after it.
        before = word_keys[np.concatenate(([self.end], self.tokens[:-1]))[:len(tokens)]]
        for length in range(2, ORDER + 1):
            ends = every if length == 2 else np.delete(every, self.begins)
            keys, first, number = np.unique(_joined_keys(before[ends], word_keys[self.tokens[ends]]), return_index=True, return_inverse=True)
            self.keys.append(keys)
            self.ends.append(ends)
            self.number.append(number)
            self.first.append(ends[first])
            before = np.concatenate((keys[:1], keys[number[:-1]])) if length < ORDER else before

    def training_counts(self) -> list[np.ndarray]:
        return [np.bincount(n[self.trains[e]], minlength=len(k)).astype(np.uint32) for k, e, n in zip(self.keys, self.ends, self.number, strict=True)]


class Automaton:
    """The part of the corpus's backoff automaton that the texts of a block can reach.

    State 0 is the root; the words follow, then the pairs. Arcs are sorted by
    state and word.
    """

    def __init__(self, block: TokenBlock, counts: list[np.ndarray], root: np.ndarray, strengths: tuple[float, float]):
        words, pairs, triples = counts
        after_one, after_two = strengths
        self.n_words, self.end = len(words), block.end
        pair_state = 1 + len(words)
        last, before_last = block.tokens[block.first[1]], np.concatenate(([block.end], block.tokens))[block.first[1]]
        pair_p = (pairs + after_one * root[last]) / (words[before_last] + after_one)
        # A triple's first two words are the pair that ends one place earlier, its last two the one that ends with it.
        context, suffix = block.number[1][block.first[2] - 1], block.number[1][block.first[2]]
        triple_p = (triples + after_two * pair_p[suffix]) / (pairs[context] + after_two)

        every = np.arange(len(words))
        known_pairs, known_triples = np.flatnonzero(pairs), np.flatnonzero(triples)
        source = np.concatenate((np.zeros_like(every), 1 + before_last[known_pairs], pair_state + context[known_triples]))
        word = np.concatenate((every, last[known_pairs], last[suffix[known_triples]]))
        target = np.concatenate((np.where(words > 0, 1 + every, 0), pair_state + known_pairs, pair_state + suffix[known_triples]))
        target[word == self.end] = 1 + self.end
        weight = np.log10(np.concatenate((root, pair_p[known_pairs], triple_p[known_triples])))
        arcs = source * self.n_words + word
        order = np.argsort(arcs)
        self.arcs, self.target, self.weight = arcs[order], target[order], weight[order]
        states = 1 + len(words) + len(pairs)
        self.first_arc = np.minimum(np.searchsorted(self.arcs, np.arange(states) * self.n_words), len(arcs) - 1)
        self.failure = np.concatenate(([0], np.zeros_like(every), 1 + last))
        self.failure_weight = np.log10(np.concatenate(([1.0], after_one / (words + after_one), after_two / (pairs + after_two))))

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """The weight of each token, reading them in order from the state after an end token.

        Equal stretches are read side by side. A state depends on the two tokens
        read last, so each stretch starts two tokens early to come to its state.
        """
        steps = int(np.ceil(np.sqrt(len(tokens)))) or 1
        early = ORDER - 1
        stretches = -(-len(tokens) // steps)
        padded = np.full(early + stretches * steps, self.end, np.int64)
        padded[early:early + len(tokens)] = tokens
        weights = np.zeros((steps, stretches))
        state = np.full(stretches, 1 + self.end)
        for step in range(-early, steps):
            word = padded[early + step::steps][:stretches]
            spent, waiting = np.zeros(stretches), np.arange(stretches)
            while len(waiting):
                wanted = state[waiting] * self.n_words + word[waiting]
                # Most states after two words have one arc; the others' are searched.
                arc = self.first_arc[state[waiting]]
                other = np.flatnonzero(self.arcs[arc] < wanted)
                arc[other] = np.minimum(np.searchsorted(self.arcs, wanted[other]), len(self.arcs) - 1)
                found = self.arcs[arc] == wanted
                taken, arc, waiting = waiting[found], arc[found], waiting[~found]
                spent[taken] += self.weight[arc]
                state[taken] = self.target[arc]
                spent[waiting] += self.failure_weight[state[waiting]]
                state[waiting] = self.failure[state[waiting]]
            if step >= 0:
                weights[step] = spent
        return weights.T.reshape(-1)[:len(tokens)]


def _edges(keys: np.ndarray, buckets: int) -> list[int]:
    starts = [((i << 64) // buckets) for i in range(buckets)]
    return [*np.searchsorted(keys, np.array(starts, np.uint64)).tolist(), len(keys)]


def _sum_up(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Totals of equal keys, in key order, and for every parcel in the order it was sent."""
    sent = [np.cumsum(expand(k, np.uint64), dtype=np.uint64) for k in keys]
    found, number = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(number, np.concatenate([expand(c, np.uint32) for c in counts]), len(found)).astype(np.int64)
    return totals, np.split(totals[number], np.cumsum([len(s) for s in sent])[:-1])


def corpus_counts(blocks: DataFrame, text_column: str, held_out_column: str) -> DataFrame:
    """Answers to each block's sequences, with totals over the training texts.

    A block writes to a bucket only if it has a sequence there, so there are
    never more rows than distinct sequences.
    """
    buckets = max(1, -(-total_text(blocks) // BUCKET_BYTES))
    asked_columns = [f"{kind}{length}" for length in range(1, ORDER + 1) for kind in ("keys", "counts")]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload in zip(batch["block"].to_pylist(), batch["payload"], strict=True):
                block = TokenBlock(payload, text_column, held_out_column)
                edges = np.array([_edges(keys, buckets) for keys in block.keys])
                used = np.flatnonzero((np.diff(edges) > 0).any(axis=0))
                columns: list[list[bytes]] = []
                for keys, counts, edge in zip(block.keys, block.training_counts(), edges, strict=True):
                    columns.append([shrink(np.diff(keys[edge[i]:edge[i + 1]], prepend=np.uint64(0))) for i in used])
                    columns.append([shrink(counts[edge[i]:edge[i + 1]]) for i in used])
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([number] * len(used), pa.int64()), *[pa.array(c, pa.binary()) for c in columns]],
                                                 ["bucket", "block", *asked_columns])

    def answer(table: pa.Table) -> pa.Table:
        data = [b""] * table.num_rows
        for length in range(1, ORDER + 1):
            sums, parcels = _sum_up(table[f"keys{length}"].to_pylist(), table[f"counts{length}"].to_pylist())
            totals = sums if length == 1 else totals
            for i, parcel in enumerate(parcels):
                packed = shrink(parcel)
                data[i] += len(packed).to_bytes(8, "little") + packed
        once = [[int(x)] + [0] * (len(data) - 1) for x in (totals.sum(), (totals > 0).sum(), (totals == 1).sum(), (totals == 2).sum())]
        return pa.table([table["block"], table["bucket"], pa.array(data, pa.binary()), *[pa.array(x, pa.int64()) for x in once]],
                        ["block", "bucket", "data", "tokens", "known", "seen_once", "seen_twice"])

    asked = blocks.select("block", "payload").mapInArrow(ask, "bucket int, block long, " + ", ".join(f"{c} binary" for c in asked_columns))
    return stage_table(asked.groupBy("bucket").applyInArrow(answer, "block long, bucket int, data binary, tokens long, known long, seen_once long, seen_twice long"), "corpus-counts")


def _answered_counts(replies: list[dict]) -> list[np.ndarray]:
    """The corpus counts of a block's sequences, by length, from the answers of all buckets."""
    counts: list[list[np.ndarray]] = [[] for _ in range(ORDER)]
    for reply in replies:
        data, at = reply["data"], 0
        for of_length in counts:
            size = int.from_bytes(data[at:at + 8], "little")
            of_length.append(expand(data[at + 8:at + 8 + size], np.int64))
            at += 8 + size
    return [np.concatenate(c) for c in counts]


def root_probabilities(counts: np.ndarray, tokens: int, known: int, seen_once: int, seen_twice: int) -> np.ndarray:
    """Discounted probability of words by their counts; a count of 0 gets what was taken off the others."""
    if not tokens:
        return np.ones(len(counts))
    discount = min(0.99, max(0.01, seen_once / max(1, seen_once + 2 * seen_twice)))
    return np.where(counts > 0, (counts - discount) / tokens, discount * known / tokens)


def score_texts(docs: DataFrame, held_out_column: str, text_column: str = "text", strengths: tuple[float, float] = STRENGTHS) -> DataFrame:
    """``docs`` with the log10 probability of each whole text, learned from texts not held out.

    Text is lower-cased (A-Z) and split at ASCII white space, and each text
    ends with an end token. Adds ``n_tokens``, ``n_known`` (tokens that occur
    in training texts), ``train_tokens``, ``base_score`` (single words, every
    count raised by 0.1) and ``score`` (the automaton's), replacing input
    columns of those names. A null text is empty, a null flag means not held
    out. Without training texts every word is unknown and the scores are 0.
    """
    added = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c not in added])
    blocks = stage_blocks(docs, text_column)
    counts = corpus_counts(blocks, text_column, held_out_column)
    total = [int(x or 0) for x in counts.agg(*[F.sum(c) for c in ("tokens", "known", "seen_once", "seen_twice")]).first()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, replies in zip(batch["payload"], batch["replies"], strict=True):
                block = TokenBlock(payload, text_column, held_out_column)
                found = _answered_counts(replies.as_py())
                weights = Automaton(block, found, root_probabilities(found[0], *total), strengths).read(block.tokens)
                c = found[0][block.tokens]
                base = np.log10((c + BASE_ADD) / (total[0] + BASE_ADD * (total[1] + 1)))
                table = block.table
                values = [np.diff(np.append(block.begins, len(block.tokens))), np.add.reduceat((c > 0).astype(np.int64), block.begins), np.full(table.num_rows, total[0]),
                          np.add.reduceat(base, block.begins), np.add.reduceat(weights, block.begins)]
                for (name, kind), column in zip(added.items(), values, strict=True):
                    table = table.append_column(name, pa.array(column, pa.int64() if kind == "long" else pa.float64()))
                yield from table.to_batches(max_chunksize=2000)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{n} {k}" for n, k in added.items()])
    return replies_by_block(blocks, counts.select("block", "bucket", "data")).select("payload", "replies").mapInArrow(score, schema)
