"""Archives of web captures: written, read back and put together again.  All pages are made up."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from reelframe.llm import warc

CAPTURES = "key long, url string, payload string"


def captures_of(spark, rows, path):
    warc.write_archives(spark.createDataFrame(rows, CAPTURES), path)
    return warc.assemble_captures(warc.read_records(spark, path))


def test_payloads_come_back_whole(spark, tmp_path):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    payloads = ["", None, "a", "line\nline\r\n\r\n", trap * 3, "é \x00" * 50, "x" * 3_000_000, "\r\n\r\n"]
    rows = [(i, f"http://a.example/{i}?q=\r\nX: y", p) for i, p in enumerate(payloads)]
    found = captures_of(spark, rows, f"{tmp_path}/w").collect()
    got = {bytes(r.metadata[0].payload): bytes(r.main.content.payload).decode() for r in found}
    assert got == {f"key: {i}\r\n".encode(): p or "" for i, p in enumerate(payloads)}
    assert all(len(r.requests) == 1 and r.requests[0].http_head.startswith("GET /") for r in found)


def test_equal_payloads_are_revisits(spark, tmp_path):
    long, short = "page " * 30, "short"
    rows = [(5, "u5", long), (3, "u3", long), (9, None, long), (1, "u1", short), (2, "u2", short), (None, "u", long), (7, "u7", "other " * 30), (7, "u7", "other " * 30)]
    found = captures_of(spark, rows, f"{tmp_path}/w").collect()
    assert len(found) == len(rows)
    ids = {r.metadata[0].payload.decode().split("\r\n")[0]: r.main for r in found}
    assert {k for k, m in ids.items() if m.record_type == "revisit"} == {"key: 5", "key: 9"}
    first = ids["key: 3"]
    assert ids["key: 9"].refers_to == first.content.record_id and ids["key: 9"].content.payload_digest == "sha256:" + hashlib.sha256(long.encode()).hexdigest()
    assert ids["key: 9"].content.payload == b"" and f"Content-Length: {len(long)}" in ids["key: 9"].content.http_head


def record(kind, record_id, *concurrent, payload=b"x"):
    fields = [f"WARC-Type: {kind}", f"warc-record-id: {record_id}", *(f"WARC-Concurrent-To: {c}" for c in concurrent), f"Content-Length: {len(payload)}"]
    return "\r\n".join(["WARC/1.0", *fields]).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_identifiers_in_either_direction_and_over_files(spark, tmp_path):
    first = [record("warcinfo", "i"), record("request", "q1"), record("response", "r1", "q1"), record("response", "r2"), b"junk\r\n", record("metadata", "m1", "q1")]
    second = [record("request", "q2", "r2"), record("metadata", "m2", "r2"), record("metadata", "m3", "gone"), record("request", "alone"), record("response", "cut", payload=b"1234567")[:-8]]
    for name, records in (("a", first), ("b", second)):
        with gzip.open(tmp_path / f"{name}.warc.gz", "wb") as f:
            f.write(b"".join(records))
    found = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    ids = lambda c: F.transform(c, lambda r: r.record_id)
    got = {r[0]: tuple(r[1:]) for r in found.select("capture_id", "main.content.record_id", ids("requests"), ids("metadata")).collect()}
    assert got == {"r1": ("r1", ["q1"], ["m1"]), "r2": ("r2", ["q2"], ["m2"]), "gone": (None, [], ["m3"])}


def test_no_captures(spark, tmp_path):
    assert captures_of(spark, [], f"{tmp_path}/w").collect() == []
