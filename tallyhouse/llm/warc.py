"""Read and write deduplicated WARC 1.1 archives, storing duplicate payloads as revisits of the first capture.

Only headers are shuffled by payload digest. Records are built with Spark expressions and written by
Spark's file writer, so any Hadoop file system works and task retries leave no partial files.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import flatten_bytes
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.tables import write_staging_table
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.session import materialize
from tallyhouse.sources.files import Folder

_GZIP_LEVEL = 4
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps the reader's output columns to WARC header fields. The page id is an extension field.
_HEADER_FIELDS = {
    "record_type": b"warc-type",
    "record_id": b"warc-record-id",
    "url": b"warc-target-uri",
    "page_id": b"warc-page-id",
    "payload_digest": b"warc-payload-digest",
    "refers_to_record": b"warc-refers-to",
}


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the
    response, and its duplicates become revisits that refer to it. Each record is a separate gzip member.
    Record ids are derived from content, so reruns write identical records.

    Null HTML becomes an empty payload and a missing URL becomes ``about:blank``. Whitespace and control
    characters in URLs are replaced with ``%20``. Null ids sort last. Rows that share an id are distinguished
    by URL and payload; rows that match on all three produce identical records. Other columns are ignored,
    and empty input produces no records.
    """
    payload = null_to_empty("html").cast("binary")
    url = F.coalesce(
        F.nullif(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("")),
        F.lit("about:blank"),
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn(
        "record_id",
        _build_record_id(F.concat_ws(" ", F.lit(date), "page_id", "url", "digest")),
    )

    headers = write_staging_table(captures.drop("payload"), "headers").filter(
        F.col("size") >= min_revisit_bytes
    )
    first_capture = F.expr(
        "min(struct(page_id IS NULL, page_id, url, record_id)) AS original"
    )
    originals = (
        headers.groupBy("digest")
        .agg(first_capture, F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    revisits = materialize(
        lookup(headers, originals, "digest").filter("record_id != original.record_id")
    )
    responses = captures.join(
        broadcast_if_small(revisits.select("record_id")), "record_id", "left_anti"
    )

    ref_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.lit(date),
    }
    records = responses.select(_build_record("response", date, F.col("payload"), {}))
    _write_gzip_members(
        records.union(
            revisits.select(_build_record("revisit", date, F.lit(b""), ref_fields))
        ),
        path,
    )


def _build_record_id(name: Column) -> Column:
    """Build a WARC record id from ``name``, formatted as a version 3 UUID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(
    record_type: str, date: str, body: Column, extra_fields: dict[str, Column]
) -> Column:
    """Serialize a record's WARC header, HTTP header and ``body``. Null header fields are omitted."""
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(F.lit(http_prefix), "size", F.lit("\r\n\r\n"))
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        **extra_fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record")


def _write_gzip_members(records: DataFrame, path: str) -> None:
    """Write records as gzip members using Spark's text writer, which preserves bytes but appends a row separator.
    A member under 16 MiB ends in a zero byte (the high byte of its size), so rows omit it and the separator adds it.
    """

    def gzip_record(record: bytes) -> bytes:
        parts = (
            record[start : start + _MAX_GZIP_MEMBER_BYTES]
            for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
        )
        return b"".join(
            zlib.compress(part, _GZIP_LEVEL, wbits=zlib.MAX_WBITS | 16)
            for part in parts
        )

    def compress(values: pa.Array) -> pa.Array:
        return pa.array(
            [gzip_record(record.as_py())[:-1] for record in values], pa.binary()
        )

    records.select(F.arrow_udf(compress, "binary")("record").cast("string")).write.text(
        path, "none", "\0"
    )
    output_dir = Folder(records.sparkSession, path)
    for name in output_dir.names():
        output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from the ``.warc`` and ``.warc.gz`` files in ``path``.

    Returns ``record_type``, ``record_id``, ``url``, ``page_id``, ``payload_digest``, ``refers_to_record``
    and ``payload`` (the content block without its HTTP header). A corrupt file raises an error.

    Compressed files are streamed, so they can be any size. Uncompressed files are read whole, because
    Spark would otherwise split them at line boundaries that may fall inside a record.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [
                *((column, pa.string()) for column in _HEADER_FIELDS),
                ("payload", pa.binary()),
            ]
        )
        rows, buffered_bytes = [], 0
        for fields, payload in parse_records(
            flatten_bytes(batch["content"])[0].data for batch in batches
        ):
            rows.append(
                {
                    **{
                        column: fields.get(name)
                        for column, name in _HEADER_FIELDS.items()
                    },
                    "payload": payload,
                }
            )
            buffered_bytes += len(payload) + sum(map(len, fields.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Gzip is not splittable, so one task reads all of a file's lines in order. The text reader preserves their bytes.
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter="*.warc.gz")
    uncompressed_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc"
    ).select("content")
    contents = uncompressed_files.union(
        lines.select(F.concat(F.col("value").cast("binary"), F.lit(b"\n")))
    )
    records = contents.mapInArrow(
        parse_partition,
        "".join(f"{column} string, " for column in _HEADER_FIELDS) + "payload binary",
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


class _ChunkStream(io.RawIOBase):
    """Read-only file-like wrapper around an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes | memoryview]) -> None:
        self._chunks = filter(len, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def parse_records(
    chunks: Iterable[bytes | memoryview],
) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and payload. Chunk boundaries may fall anywhere."""
    stream = io.BufferedReader(_ChunkStream(chunks), _BATCH_BYTES)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get(b"content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"the WARC record {fields.get(b'warc-record-id')!r} does not have its stated length"
            )
        is_http = fields.get(b"content-type", b"").startswith(b"application/http")
        yield fields, block.partition(b"\r\n\r\n")[2] if is_http else block


def resolve_revisits(records: DataFrame, **payload_exprs: Column) -> DataFrame:
    """Return responses and revisits with ``payload_exprs`` evaluated on the original response's ``payload``.

    The expressions are evaluated once per response, so the join carries only the requested values. For a
    revisit, ``refers_to`` is the response's ``page_id``. Revisits with no matching response get nulls.
    """
    captures = records.filter("record_type IN ('response', 'revisit')")
    values = F.struct(
        *(expr.alias(name) for name, expr in payload_exprs.items())
    ).alias("values")
    captures = write_staging_table(
        captures.select(
            "page_id", "url", "record_type", "record_id", "refers_to_record", values
        ),
        "records",
    )
    responses = captures.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "values"
    )
    revisits = captures.filter("record_type = 'revisit'").drop("values")
    resolved = lookup(
        revisits,
        originals.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        "left",
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "url", "values.*", "record_type", "refers_to"
    )
