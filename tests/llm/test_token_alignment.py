import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from regiostat.llm import token_alignment
from regiostat.llm.bpe import byte_letters
from regiostat.llm.token_alignment import ADDED, align_tokenizers, piece_bytes


def plain_alignment(texts):
    """The same figures from the libraries' encodings of whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letter = byte_letters()
    linked, groups_of = [], []
    for text in texts:
        groups = []
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(letter[c] for c in first.id_to_token(i)) for i in a]
            b_bytes = [piece_bytes(second.id_to_piece(i)) for i in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                i = j = at_a = at_b = 0
                start = 0, 0
                while i < len(a):
                    at_a, i = at_a + len(a_bytes[i]), i + 1
                    while at_b < at_a:
                        at_b, j = at_b + len(b_bytes[j]), j + 1
                    if at_a == at_b:
                        groups.append((a[start[0]:i], b[start[1]:j]))
                        start = i, j
        groups_of.append(groups)
        linked.append(Counter((x, y) for own, other in groups for x in own for y in other))
    count = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links.values()), sum(n for p, n in links.items() if count[p] == best[p[0]]),
             sum(n * count[p] for p, n in links.items()), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
            for g, links in zip(groups_of, linked)]


@pytest.mark.parametrize("block_bytes", [500, 8 << 20])
def test_alignment_equals_whole_texts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(7)
    words = ["the", "xylophone", "tionthing", "é", "日本語", " ", "\n", "\t ", "\r\n", "<|endoftext|>", "<s>", "1234567", "don't", "...", " ", "naïveté", "😀", "\x00"]
    texts = [rng.choice(["", " ", "\n"]).join(rng.choice(words) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "a", " a", "a ", "a▁b", "▁", "x" * 5000, " " * 3000, "the cat " * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, other string, n_a int").repartition(3)
    found = align_tokenizers(docs)
    assert found.columns == ["doc_id", "other", *ADDED]
    rows = sorted(found.collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text, expected in zip(rows, texts, plain_alignment(texts)):
        assert tuple(row[2:]) == expected, repr(text)[:200]


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "")], "doc_id long, text string")
    assert [tuple(r[1:]) for r in align_tokenizers(docs, digest_groups=True).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert align_tokenizers(docs.limit(0)).count() == 0
