"""WARC archives written and read by Spark.

Payloads travel as rows of a chunked record table: a record number, a chunk number, at most
``CHUNK_BYTES`` of data, and the SHA-1 of the payload up to there.  No step after the first holds
a whole large payload.  In the archive every chunk is a WARC record of its own: the first one the
response, the others its continuation segments, as the standard provides.  The first record of
equal payloads is a response; the others are revisits that refer to it and hold no payload.

Archives are gzip files of Spark's text source.  Its line separator is the empty line that ends
WARC headers and records, so header, HTTP header and payload chunk are one text row each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.staging import stored

CHUNK_BYTES = 1 << 20
_END = "\r\n\r\n"
_CHUNKS = "record long, page_id {id}, url string, chunk int, offset long, data binary, digest string, last boolean"
_TYPES = {"chunk": pa.int32(), "segment": pa.int32(), "data": pa.binary(), "url": pa.string(), "refers_to": pa.string()}
_SEGMENTS = "record long, page_id string, record_type string, refers_to string, segment int, payload_bytes long, payload_digest string, data_sha1 string, data binary"


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def chunk_records(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of ``pages`` (page_id, url, html, any others).

    A null html is an empty payload, and an empty payload is one empty chunk.  Every row is a
    record, also if its page_id is null or repeats.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for record, page, url, payload in zip(*(batch.column(c) for c in ("record", "page_id", "url", "payload"))):
                view = memoryview(payload.as_buffer() or b"")
                sha1 = hashlib.sha1()
                for chunk, start in enumerate(range(0, max(len(view), 1), chunk_bytes)):
                    data = view[start : start + chunk_bytes]
                    sha1.update(data)
                    rows.append((record.as_py(), page.as_py(), url.as_py(), chunk, start, bytes(data), digest_text(sha1.digest()), start + chunk_bytes >= len(view)))
                    held += len(data)
                    if held >= 16 * chunk_bytes:
                        yield _batch(rows, schema)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, schema)

    schema = _CHUNKS.format(id=pages.schema["page_id"].dataType.simpleString())
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")
    source = pages.select(F.monotonically_increasing_id().alias("record"), "page_id", F.col("url").cast("string").alias("url"), payload)
    return source.mapInArrow(chunks, schema)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES.get(n)) for c, n in zip(zip(*rows), names)], names)


def _verdicts(chunks: DataFrame, revisit_bytes: int) -> DataFrame:
    """(record, size, payload_digest, refers_record, refers_to): the last two for revisits only."""
    heads = chunks.where("last").select("record", "page_id", (F.col("offset") + F.octet_length("data")).alias("size"), F.col("digest").alias("payload_digest"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "record")).alias("first")
    firsts = heads.where(F.col("size") >= revisit_bytes).groupBy("payload_digest").agg(first, F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisit = F.col("first.record") != F.col("record")
    return heads.drop("page_id").join(firsts, "payload_digest", "left").select(
        "record", "size", "payload_digest", F.when(revisit, F.col("first.record")).alias("refers_record"), F.when(revisit, F.col("first.page_id")).alias("refers_to")
    )


def write_archives(chunks: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write the chunked record table as ``path``/*.txt.gz, WARC 1.1.

    Of records with equal payloads of at least ``revisit_bytes``, that with the smallest page_id
    (null last, then the first row) is the response.
    """
    rows = chunks.drop("digest", "last").join(_verdicts(chunks, revisit_bytes), "record").where("refers_record is null or chunk = 0")
    is_revisit, first = F.col("refers_record").isNotNull(), F.col("chunk") == 0
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"))
    http_bytes = F.when(first, F.octet_length(http) + len(_END)).otherwise(0)
    uri = lambda record, chunk: F.concat(F.lit("<urn:record:"), record, F.lit(":"), chunk, F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    segmented = F.col("size") > F.octet_length("data")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(is_revisit, "revisit").when(first, "response").otherwise("continuation")),
        field("WARC-Record-ID", uri(F.col("record"), F.col("chunk"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # Control characters and spaces would break the header.
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(is_revisit, field("WARC-Refers-To", uri(F.col("refers_record"), F.lit(0)))),
        F.when(is_revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(~is_revisit & segmented, field("WARC-Segment-Number", F.col("chunk") + 1)),
        F.when(~is_revisit & ~first, field("WARC-Segment-Origin-ID", uri(F.col("record"), F.lit(0)))),
        F.when(first, F.lit("Content-Type: application/http; msgtype=response")),
        field("Payload-Length", F.col("size")),
        field("Page-ID", F.url_encode(F.col("page_id").cast("string"))),
        field("Refers-To-Page-ID", F.url_encode(F.col("refers_to").cast("string"))),
        field("Content-Length", http_bytes + F.when(is_revisit, 0).otherwise(F.octet_length("data"))),
    )
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("data").cast("string"))
    parts = F.when(first, F.array(header, http, body)).otherwise(F.array(header, body))
    rows.select(F.explode(parts).alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row for each WARC record of the archives, with the SHA-1 of its part of the payload.

    ``data`` is kept only for payloads of several segments, whose digest is still to be taken.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One task reads a gzip file from start to end; with the separators put back, its rows are
        # the archive's bytes again.  Only the record that is being read is held.
        stream, header = bytearray(), None
        for batch in batches:
            rows = []
            for value in batch.column("value"):
                stream += value.as_py() + end
                if header is None:
                    text, _, rest = bytes(stream).lstrip(b"\r\n").partition(end)
                    if not text:
                        continue
                    header = dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
                    need, stream = int(header["Content-Length"]) + len(end), bytearray(rest)
                if len(stream) >= need:
                    rows.append(_segment(header, bytes(stream[: need - len(end)])))
                    stream, header = stream[need:], None
            if rows:
                yield _batch(rows, _SEGMENTS)

    end = _END.encode()
    lines = spark.read.option("lineSep", _END).text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, _SEGMENTS)


def _segment(header: dict[str, str], block: bytes) -> tuple:
    kind = header["WARC-Type"]
    data = block if kind == "continuation" else block.partition(_END.encode())[2]
    return (
        int(header["WARC-Record-ID"].split(":")[2]),
        header.get("Page-ID"),
        kind,
        header.get("Refers-To-Page-ID"),
        int(header.get("WARC-Segment-Number", 1)),
        int(header["Payload-Length"]),
        header["WARC-Payload-Digest"].removeprefix("sha1:"),
        digest_text(hashlib.sha1(data).digest()),
        data if "WARC-Segment-Number" in header else None,
    )


def read_records(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """One row for each archived page: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The digest of every response is taken anew from its payload, chunk by chunk; a payload that
    does not match its header fails the read.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha1, held = None, 0
        for batch in batches:
            rows = []
            for record, page, kind, refers, segment, size, digest, data_sha1, data in zip(*(c.to_pylist() for c in batch.columns)):
                if data is not None:
                    sha1, held = (hashlib.sha1(), 0) if segment == 1 else (sha1, held)
                    sha1.update(data)
                    held += len(data)
                    if held < size:
                        continue
                    data_sha1 = digest_text(sha1.digest())
                if kind != "revisit" and data_sha1 != digest:
                    raise ValueError(f"record {record}: payload digest {data_sha1}, header {digest}")
                rows.append((page, size, digest, "revisit" if kind == "revisit" else "response", refers))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    segments = read_segments(spark, path).repartition("record").sortWithinPartitions("record", "segment")
    records = segments.mapInArrow(joined, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    ids = {c: F.url_decode(c).cast(id_type) for c in ("page_id", "refers_to")}
    return records.withColumns(ids)


def archive(pages: DataFrame, path: str, revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``pages`` as archives under ``path`` and read them back."""
    write_archives(stored(chunk_records(pages, chunk_bytes), "record-chunks"), path, revisit_bytes)
    return read_records(pages.sparkSession, path, pages.schema["page_id"].dataType.simpleString())
