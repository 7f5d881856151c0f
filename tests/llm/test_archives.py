"""Archives of captured pages: what is written comes back, and foreign archives are read whole."""

from __future__ import annotations

import gzip
import hashlib

from strata.llm import warc

SCHEMA = "id long, url string, fetched_at timestamp, payload string, request string, metadata string, kind string"
LONG = "<p>same page</p>" * 10


def key(capture: str) -> int | None:
    name = capture.split(":")[2]
    return None if name == "null" else int(name)


def written(spark, tmp_path, rows):
    frame = spark.createDataFrame([(i, url, None, payload, request, meta, "x") for i, url, payload, request, meta in rows], SCHEMA)
    path = str(tmp_path / "archives")
    warc.write_archives(frame.repartition(3), path)
    return warc.assemble(warc.read_records(spark, path))


def test_round_trip_with_revisits_and_odd_rows(spark, tmp_path):
    # Made-up payloads; some hold version lines and whole records of their own.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:fake>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    payloads = [LONG, LONG, LONG, None, "", "é" * 49, "é" * 49, "é" * 50, "é" * 50, inner, "WARC/1.", "WARC/1.WARC/1.0\r\n", inner * 3, "\r\n\r\nx\r\n\r\n", "Content-Length: 5"]
    rows = [(i + 1, f"http://h/{i}\r\nWARC-Type: request", p, f"GET /{i} HTTP/1.1\r\n\r\n" if i % 2 else None, None if i % 3 else f"n: {i}") for i, p in enumerate(payloads)]
    got = {key(r.capture): r for r in written(spark, tmp_path, rows).collect()}
    assert len(got) == len(rows)
    first: dict[bytes, int] = {}
    for i, _, payload, request, meta in rows:
        body = (payload or "").encode()
        origin = first.setdefault(body, i) if len(body) >= 100 else i
        row = got[i]
        assert (row.kind, row.payload_bytes, row.payload_digest) == ("response" if origin == i else "revisit", len(body), hashlib.sha256(body).hexdigest())
        assert row.refers_to == (None if origin == i else f"<urn:capture:{origin}:response>")
        assert row.payload is None if origin != i else bytes(row.payload) == body
        assert (row.request.http_header if row.request else None) == (request[:-4] if request else None)
        assert row.metadata == ([meta] if meta else None)
        assert row.url == f"http://h/{i - 1}%0D%0AWARC-Type: request"


def test_repeated_and_null_ids(spark, tmp_path):
    rows = [(5, "u", LONG, "GET / HTTP/1.1\r\n\r\n", "a: 1"), (5, "u", LONG, "GET / HTTP/1.1\r\n\r\n", "a: 1"), (None, None, LONG, None, None), (7, "u", LONG, None, None)]
    got = sorted((key(r.capture) or 0, r.kind, len(r.metadata or [])) for r in written(spark, tmp_path, rows).collect())
    assert got == [(0, "revisit", 0), (5, "response", 1), (5, "response", 1), (7, "revisit", 0)]


def test_no_captures(spark, tmp_path):
    assert written(spark, tmp_path, []).count() == 0


def record(kind: str, name: str, block: bytes, *more: str) -> bytes:
    lines = [f"warc-type: {kind}", f"WARC-Record-ID: <{name}>", *more, "Content-Type: application/http", f"Content-Length:{len(block)}"]
    return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_foreign_compressed_archive(spark, tmp_path):
    """Links in every direction, a folded header line, bytes that are no text, and a request without a response."""
    parts = [
        record("warcinfo", "info", b"software: made up"),
        record("request", "q1", b"GET /a HTTP/1.0\r\n\r\n"),
        record("response", "r1", b"HTTP/1.0 200 OK\r\n\r\n\xff\x00\xfe", "WARC-Concurrent-To: <q1>", "WARC-Concurrent-To:\r\n <m0>"),
        record("metadata", "m1", b"x\r\n\r\nvia q1", "WARC-Concurrent-To: <q1>"),
        record("request", "q2", b"GET /b HTTP/1.0\r\n\r\n", "WARC-Concurrent-To: <lost>"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(p) for p in parts))
    got = {r.capture: r for r in warc.assemble(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(got) == {"<r1>", "<lost>"}
    assert bytes(got["<r1>"].payload) == b"\xff\x00\xfe"
    assert got["<r1>"].request.http_header == "GET /a HTTP/1.0" and got["<r1>"].metadata == ["via q1"]
    assert got["<lost>"].kind is None and got["<lost>"].request.http_header == "GET /b HTTP/1.0"
