import random

import pytest
import xxhash
from pyspark.sql import functions as F

import regiostat.llm.simhash as simhash
from regiostat.llm.components import connected_components
from regiostat.llm.simhash import fingerprint, near_duplicates, near_fingerprints


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_by_its_definition():
    rng = random.Random(8)
    for n in [0, 1, 2, 3, 4, 50, 51]:
        text = " \t".join(rng.choice(["The", "ÉA", "cat", "x y"]) for _ in range(n))
        words = [w.lower() if w.isascii() else w.replace("A", "a") for w in text.replace("\t", " ").split(" ") if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) % (1 << 64) == expected


@pytest.mark.parametrize("tile", [8192, 50])
def test_links_join_all_within_the_distance(spark, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(tile)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for p in list(prints)[:60]:
        for _ in range(8):
            p ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 4))) % (1 << 64)
            prints.add(p)
    base = rng.getrandbits(64) & ~0xFFF  # many prints in one cell
    prints |= {base | rng.getrandbits(12) for _ in range(300)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    close = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    assert all((r.a ^ r.b) % (1 << 64) != 0 and ((r.a ^ r.b) % (1 << 64)).bit_count() <= 3 for r in links)
    assert groups_of(signed, [(r.a, r.b) for r in links]) == groups_of(signed, close)


def test_components_of_a_chain_and_stars(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:], strict=False)) + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(60), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    text = lambda: " ".join(str(rng.randrange(500)) for _ in range(400))
    a, b = text(), text()
    rows = [(5, a), (3, a + " end"), (9, b), (9, b), (None, b), (1, None), (2, ""), (4, " \n"), (None, "only here")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, print int")
    found = near_duplicates(docs)
    assert len(found.collect()) == len(rows)
    assert {r.doc_id: r.component_id for r in found.where("doc_id IS NOT NULL").collect()} == {5: 3, 3: 3, 9: 9, 1: 1, 2: 1, 4: 1}
    assert sorted(str(r.component_id) for r in found.where(F.col("doc_id").isNull()).collect()) == ["9", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0
