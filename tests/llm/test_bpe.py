import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from regiostat.llm.bpe import decode_tokens, encode_texts, prefix_text_encoder, tokenizer_file


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts():
    rng = random.Random(11)
    alphabet = [*"aaaabcdethinor  \n\t'", "é", "ß", "漢", "字", "😀", " ", " ", "\x1c", "\x85", "1", "²", "½", "٣", ".", "-", "<|endoftext|>", "'s", " the", "́", "_", "\0"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(6000)]
    texts += ["a" * n for n in range(1, 80)] + ["ab" * 400, "\n" * 50 + " x", "the" * 3000, "  a   b    c ", "<|endoftext|><|endoftext|> x"]
    return texts


def test_ids_equal_the_library(library):
    encoder = prefix_text_encoder(tokenizer_file())
    texts = odd_texts()
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.ids, text


def test_every_token_and_its_neighbours(library):
    encoder = prefix_text_encoder(tokenizer_file())
    words = [library.decode([i]) for i in range(0, 50000, 3)]
    texts = [a + b for a, b in zip(words, words[7:], strict=False)]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.ids, text


def test_round_trip_of_a_table(spark, library):
    rows = [(i, t) for i, t in enumerate(odd_texts()[:500])] + [(None, None), (3, "again"), (4, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, token_ids int")
    found = decode_tokens(encode_texts(docs)).collect()
    assert sorted((r.text or "", r.decoded) for r in found) == sorted((t or "", t or "") for _, t in rows)
    bad = spark.createDataFrame([(bytes([200, 0, 0, 0, 255, 255, 9, 0]),), (None,)], "token_ids binary")
    assert [r.decoded for r in decode_tokens(bad).collect()] == [library.decode([200]), ""]
    assert decode_tokens(encode_texts(docs.limit(0))).count() == 0
