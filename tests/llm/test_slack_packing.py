import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from regiostat.llm.bpe import tokenizer_file
from regiostat.llm.slack_packing import fullest, pack_pieces, plan_sequences, rank_encoder, token_pieces


def test_fullest_reaches_the_best_total():
    rng = random.Random(2)
    for _ in range(300):
        room = rng.randint(1, 60)
        counts = {rng.randint(1, 40): rng.randint(0, 3) for _ in range(5)}
        totals = {0}
        for length, n in counts.items():
            totals = {t + k * length for t in totals for k in range(n + 1)}
        taken = fullest(counts, room)
        assert sum(k * v for k, v in taken.items()) == max(t for t in totals if t <= room)
        assert all(v <= counts[k] for k, v in taken.items())


def fewest(counts, capacity):
    """No packing can do with less: pieces over half a sequence never share one, nor do they with ones too long for their room."""
    bound = 0
    for small in range(1, capacity // 2 + 1):
        alone = sum(n for k, n in counts.items() if k > capacity - small)
        half = {k: n for k, n in counts.items() if capacity // 2 < k <= capacity - small}
        rest = sum(k * n for k, n in counts.items() if small <= k <= capacity // 2) - sum((capacity - k) * n for k, n in half.items())
        bound = max(bound, alone + sum(half.values()) + max(0, -(-rest // capacity)))
    return bound


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(4)
    counts = {rng.randint(1, 1024): rng.randint(1, 900) for _ in range(700)}
    plan, sequences = plan_sequences(counts, 1024)
    used = defaultdict(int)
    for times, taken in plan:
        assert sum(k * v for k, v in taken.items()) <= 1024
        for k, v in taken.items():
            used[k] += times * v
    assert used == counts
    assert sequences <= 1.01 * fewest(counts, 1024)


def check_places(rows, capacity):
    inside = defaultdict(list)
    for r in rows:
        inside[r.sequence_id].append((r.offset, r.length))
    for places in inside.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_pieces_of_texts(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(["the", "cat", "xylophone", "é", "<|endoftext|>"]) for _ in range(rng.randint(0, 300))) for _ in range(200)]
    rows = [*enumerate(texts), (7, texts[7]), (None, None), (900, ""), (901, "long text " * 4000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string").repartition(4)
    pieces = token_pieces(docs, capacity=128)
    packed = pack_pieces(pieces, 128).collect()
    check_places(packed, 128)
    assert len({r.sequence_id for r in packed}) <= 1.01 * fewest(Counter(r.length for r in packed), 128) + 1
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    parts = defaultdict(dict)
    for r in packed:
        parts[r.doc_id][r.piece] = r
    assert len(packed) == sum(-(-len(known[i]) // 128) for i, _ in rows)
    for i, ids in known.items():
        found, at = [], 0
        for k in range(len(parts[i])):
            r = parts[i][k]
            assert r.start == at and r.length == len(r.ids) // 4 and (k == 0 or r.length == 128)
            found += np.frombuffer(r.ids, "<u4").tolist()
            at += r.length
        assert found == ids


def test_white_space_of_any_width():
    rng = random.Random(1)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = rank_encoder(tokenizer_file())
    for _ in range(3000):
        text = "".join(rng.choice(["a", "1", ".", " ", " ", "\n", "\t", "\u00a0", "\x1c", "é", "'s"]) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_lengths(spark):
    pieces = spark.createDataFrame([(None, 1), (0, 2), (5, 3), (11, 4), (5, 5), (10, 6)], "length int, offset int")
    rows = pack_pieces(pieces, 10).collect()
    assert sorted((r.length or 0, r.sequence_id is None) for r in rows) == [(0, True), (0, True), (5, False), (5, False), (10, False), (11, True)]
    assert len({r.sequence_id for r in rows if r.sequence_id is not None}) == 2
    assert pack_pieces(pieces.limit(0), 10).count() == 0


def test_white_space_of_any_length():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = rank_encoder(tokenizer_file())
    for text in (" " * 2_000_000, "a" + "\n" * 1500 + "b", "a " + " \t" * 1000 + " b" + " " * 3000, " " * 1200 + "<|endoftext|>" + "　" * 1100 + "!"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
