"""Web captures as WARC archives, and archives back as one nested row per capture.

A capture is a transaction of several records: the request, the response (or a
revisit, if its payload was stored before) and metadata.  They name each other by
concurrent-to identifiers, in either direction, and may lie in different files.
Archives are gzip files, which Spark reads from their start in one task each, so
records are found by their declared length, whatever their payload holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.stored import stored
from reelframe.session import work_dir

#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Record types that a capture is built around; requests and metadata belong to one of them.
MAIN_TYPES = ("response", "revisit", "resource")

#: Bytes of records that leave a task at a time.
BATCH_BYTES = 8 << 20

_RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("http_head", pa.string()),
        ("payload", pa.binary()),
    ]
)
_RECORD_TYPES = (
    "record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string, payload_digest string, http_head string, payload binary"
)


def _record_id(role: str, *parts: Column) -> Column:
    """The same identifier for the same parts, so that a task that runs again writes the same records."""
    digest = F.md5(F.concat_ws("\n", F.lit(role), *(F.coalesce(p.cast("string"), F.lit("")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, block: Column, **fields: Column | str) -> Column:
    """One record without its closing empty lines; fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = [F.concat(F.lit(f"{name.replace('_', '-')}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *named, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(head, F.lit("\r\n\r\n"), block)


def write_archives(captures: DataFrame, path: str) -> None:
    """Write (key, url, payload) rows as archives: a request, a response or revisit, and a metadata record each.

    Of equal payloads of at least REVISIT_BYTES, the one with the smallest key is
    the response and the others revisit it.  A null payload is empty; rows without
    a key, and several rows with the smallest key, are responses.
    """
    line = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"[\x00-\x20]", "%20")
    rows = captures.select("key", line(F.col("url")).alias("url"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.col("key").isNotNull() & (F.octet_length("payload") >= REVISIT_BYTES)).select("key", "url", "digest")
    firsts = large.groupBy("digest").agg(F.min(F.struct("key", "url")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.join(firsts, "digest").where("key != first.key").select("key", "digest", "first").distinct()

    told = rows.join(revisits, ["key", "digest"], "left")
    again = F.col("first").isNotNull()
    own = [F.col("key"), F.col("url"), F.col("digest")]
    main_id = F.when(again, _record_id("revisit", *own)).otherwise(_record_id("response", *own))
    common = {"WARC_Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC_Target_URI": F.col("url")}
    size = F.octet_length("payload").cast("string")
    http_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    main = _record(
        F.when(again, "revisit").otherwise("response"),
        F.concat(http_head, F.when(again, "").otherwise(F.col("payload").cast("string"))),
        WARC_Record_ID=main_id,
        **common,
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Profile=F.when(again, REVISIT_PROFILE),
        WARC_Refers_To=F.when(again, _record_id("response", F.col("first.key"), F.col("first.url"), F.col("digest"))),
        Content_Type="application/http; msgtype=response",
    )
    page = F.regexp_replace("url", "^[^:/]*://[^/?#]*", "")
    host = F.regexp_extract("url", "^[^:/]*://([^/?#]*)", 1)
    request = _record(
        "request",
        F.concat(F.lit("GET "), F.when(page.startswith("/"), page).otherwise(F.concat(F.lit("/"), page)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")),
        WARC_Record_ID=_record_id("request", *own),
        **common,
        WARC_Concurrent_To=main_id,
        Content_Type="application/http; msgtype=request",
    )
    about = F.concat_ws("\r\n", F.concat(F.lit("key: "), F.col("key").cast("string")), F.concat(F.lit("first-key: "), F.col("first.key").cast("string")), F.lit(""))
    metadata = _record("metadata", about, WARC_Record_ID=_record_id("metadata", *own), **common, WARC_Concurrent_To=main_id, Content_Type="application/warc-fields")
    told.select(F.explode(F.array(request, main, metadata))).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _next_records(data: bytearray) -> Iterator[dict]:
    """Take all whole records from the beginning of data."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0 and (body := data.find(b"\r\n\r\n", start)) >= 0:
        fields: dict[str, list[str]] = {}
        for line in data[start:body].decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal():
            at = start + 5
            continue
        at = start
        end = body + 4 + int(length)
        if end > len(data):
            break
        block, http_head = bytes(data[body + 4 : end]), None
        one = lambda name: fields.get(name, [None])[0]
        if (one("content-type") or "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            http_head = head.decode("utf-8", "replace")
        yield {
            "record_id": one("warc-record-id"),
            "record_type": one("warc-type"),
            "target_uri": one("warc-target-uri"),
            "date": one("warc-date"),
            "concurrent_to": fields.get("warc-concurrent-to", []),
            "refers_to": one("warc-refers-to"),
            "payload_digest": one("warc-payload-digest"),
            "http_head": http_head,
            "payload": block,
        }
        at = end
    del data[:at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives under path, HTTP heads apart from payloads.

    Bytes between records are skipped; a record that its file cuts off is left out.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, last, out, size = bytearray(), None, [], 0
        for batch in batches:
            files = batch.column("file").to_numpy()
            cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1), len(files)] if len(files) else []
            for first, end in zip(cuts, cuts[1:]):
                if files[first] != last:
                    data, last = bytearray(), files[first]
                data += b"\n".join(batch.column("line").slice(first, end - first).to_pylist()) + b"\n"
                for record in _next_records(data):
                    out.append(record)
                    size += len(record["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(out, _RECORD)
                        out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, _RECORD)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")).mapInArrow(parse, _RECORD_TYPES)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: (capture_id, main, requests, metadata), joined through concurrent-to identifiers.

    Each record keeps all its columns, so a caller that needs no payloads can
    leave them out beforehand.  ``main`` is the response, revisit or resource.  A request may name it or be
    named by it, and metadata may name either.  Requests and metadata whose main
    record is missing make up a capture without one; a record given twice counts
    once among these, but a main record given twice is two captures.  Other record
    types, and requests and metadata that no identifier ties to anything, are left out.
    """
    content = F.struct(*[c for c in records.columns if c not in ("record_type", "concurrent_to", "refers_to")])
    is_main = F.col("record_type").isin(*MAIN_TYPES)
    links = records.select("record_id", "record_type", F.explode("concurrent_to").alias("to"))
    named = links.where(is_main).select(F.col("to").alias("named"), F.col("record_id").alias("of"))
    naming = links.where("record_type = 'request'").select(F.col("record_id").alias("named"), F.col("to").alias("of"))
    request_of = named.unionByName(naming).groupBy("named").agg(F.min("of").alias("of"))

    beside = records.where(F.col("record_type").isin("request", "metadata"))
    asked = F.col("record_type") == "request"
    beside = beside.select("record_type", content.alias("content"), F.when(asked, F.col("record_id")).otherwise(F.get("concurrent_to", F.lit(0))).alias("named"))
    placed = beside.join(request_of, "named", "left").withColumn("capture_id", F.coalesce("of", F.when(~asked, F.col("named")))).where("capture_id is not null")
    both = placed.groupBy("capture_id").agg(F.collect_set(F.when(asked, F.col("content"))).alias("requests"), F.collect_set(F.when(~asked, F.col("content"))).alias("metadata"))

    main = records.where(is_main).select(F.col("record_id").alias("capture_id"), F.struct("record_type", "refers_to", content.alias("content")).alias("main"))
    none = F.array().cast(dict(both.dtypes)["requests"])
    return main.join(both, "capture_id", "full").select("capture_id", "main", F.coalesce("requests", none).alias("requests"), F.coalesce("metadata", none).alias("metadata"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to archives and read back: size and digest of its payload, and which page it revisits."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    path = work_dir(spark, "archives")
    write_archives(pages.select(F.col("page_id").alias("key"), "url", F.col("html").alias("payload")), path)
    records = read_records(spark, path).withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_sha256": F.sha2("payload", 256)})
    # Pages are only measured here, so they need not travel to the join.
    records = records.withColumn("payload", F.when(F.col("record_type") == "metadata", F.col("payload")))
    captures = assemble_captures(stored(records, "archive-records"))
    about = F.decode(F.get("metadata", F.lit(0))["payload"], "UTF-8")
    number = lambda text, name: F.regexp_extract(text, rf"(?m)^{name}: *(-?\d+)", 1).try_cast("bigint")
    again = F.col("main.record_type") == "revisit"
    return captures.where("main is not null").select(
        number(about, "key").alias("page_id"),
        F.when(again, number(F.col("main.content.http_head"), "Content-Length")).otherwise(F.col("main.content.payload_bytes")).alias("payload_bytes"),
        F.when(again, F.substring_index("main.content.payload_digest", ":", -1)).otherwise(F.col("main.content.payload_sha256")).alias("payload_digest"),
        F.col("main.record_type").alias("record_type"),
        number(about, "first-key").alias("refers_to"),
    )
