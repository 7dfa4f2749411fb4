import base64
import hashlib
import random

import pytest

from regiostat.llm.warc import from_chunks, page_id_of, page_of, parse_archive, read_payloads, record_id, to_chunks, write_archives


@pytest.mark.parametrize("size", [0, 1, 7, 8, 100])
def test_chunks_round_trip(size):
    payload = bytes(i % 256 for i in range(size))
    assert from_chunks(to_chunks(payload, 8)) == payload
    assert from_chunks(b"3;x=y\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"


def test_record_ids_hold_the_page(spark):
    keys = [0, 5, -1, 2**63 - 1, -2**63, None]
    digest = base64.b32encode(hashlib.sha1(b"x").digest()).decode()
    names = [record_id(k, digest, c) for k in keys for c in (0, 1, 4096, 70_000)]
    assert len(set(names)) == len(names)
    assert [page_of(n) for n in names[::4]] == keys
    assert [r[0] for r in spark.createDataFrame([(n,) for n in [*names[1::4], None]], "name string").coalesce(1).select(page_id_of("name")).collect()] == [*keys, None]


def test_round_trip(spark, tmp_path):
    rng = random.Random(4)
    body = lambda n: "".join(rng.choice("ab<é>\r\n ") for _ in range(n))
    rows = [(i, f"http://h/{i}", body(rng.choice([0, 10, 5000]))) for i in range(60)]
    rows += [(100 + i, "http://copy/ x", rows[2][2] + "long" * 2000) for i in range(5)] + [(7, None, rows[7][2]), (200, "u", None), (None, "n", "no id"), (None, "n", "no id"), (300, "u", "WARC/1.1\r\n\r\n")]
    folder = str(tmp_path / "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    write_archives(pages, folder, segment_bytes=1000, archive_bytes=20_000, min_revisit_bytes=5)
    found = read_payloads(spark, folder).collect()
    assert len(found) == len(rows)
    last = {}
    for key, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if key is None else key)
    texts = {k: h or "" for k, _, h in rows if k is not None}
    for r in found:
        key = page_of(r.record_id)
        text = texts[key] if key is not None else "no id"
        revisit = key is not None and len(text.encode()) >= 5 and last[text] > key
        assert (r.record_type, r.refers_to and page_of(r.refers_to)) == (("revisit", last[text]) if revisit else ("response", None))
        assert r.payload_bytes == len(text.encode())
        assert r.digest == "sha1:" + base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert r.payload == (None if revisit else text.encode())
    # Every reference leads to a stored response.
    assert {r.refers_to for r in found if r.refers_to} <= {r.record_id for r in found if r.record_type == "response"}


def test_missing_segment_and_plain_archive(spark, tmp_path):
    record = lambda kind, name, more, block: f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    content = (record("warcinfo", "<i>", "", "about") + record("response", "<a>", "WARC-Segment-Number: 1\r\n", "HTTP/1.1 200 OK\r\n\r\nab")
               + record("continuation", "<b>", "WARC-Segment-Origin-ID: <a>\r\nWARC-Segment-Number: 3\r\nWARC-Segment-Total-Length: 25\r\n", "ef")
               + record("response", "<c>", "", "HTTP/1.1 200 OK\r\n\r\nbody"))
    assert len(list(parse_archive(content))) == 4
    (tmp_path / "x.warc").write_bytes(content)
    assert {r.record_id: r.payload for r in read_payloads(spark, str(tmp_path)).collect()} == {"<a>": None, "<c>": b"body"}


def test_damaged_chunks_leave_other_records_readable(spark, tmp_path):
    # Deliberately corrupted framing, made up for this test.
    bodies = {"<cut>": "5\r\nab", "<no end>": "2\r\nab\r\n", "<no size>": "x\r\nab\r\n0\r\n\r\n", "<negative>": "-5\r\nab\r\n0\r\n\r\n", "<whole>": "2\r\nab\r\n0\r\n\r\n"}
    head = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    (tmp_path / "x.warc").write_bytes("".join(
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {name}\r\nContent-Length: {len(head + body)}\r\n\r\n{head}{body}\r\n\r\n" for name, body in bodies.items()).encode())
    found = {r.record_id: (r.payload, r.payload_bytes) for r in read_payloads(spark, str(tmp_path)).collect()}
    assert found == {name: (b"ab", 2) if name == "<whole>" else (None, None) for name in bodies}


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_payloads(spark, folder).count() == 0
