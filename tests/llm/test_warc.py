"""Tests that pages round-trip through deduplicated archives and that the files conform to the WARC format."""

import gzip
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import utc_midnight
from tallyhouse.llm.warc import (
    parse_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import generate_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows, settings

PAGE = generate_text(0, 40)
# Synthetic payload that mimics the start of another WARC record.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é" * 5


def round_trip_warc(spark, rows, archive_dir):
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    write_archives(
        add_conflicting_columns(pages_df, "payload digest size record"),
        str(archive_dir),
        utc_midnight(2026, 2, 1),
    )
    return resolve_revisits(
        read_archives(spark, str(archive_dir)), html=F.col("payload").cast("string")
    )


def iter_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        content = path.read_bytes()
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(content)
            assert decompressor.eof
            content = decompressor.unused_data


def test_round_trip_resolves_revisits_to_the_smallest_id(spark, tmp_path):
    original_ids = {
        None: 3,
        3: None,
        8: 3,
        20: None,
        21: 20,
        30: None,
        31: None,
        40: None,
        41: None,
        50: None,
        51: 50,
        60: None,
    }
    pages = (
        [PAGE] * 3
        + ["é" * 50] * 2
        + ["x" * 99] * 2
        + [None, ""]
        + [WARC_LIKE_PAYLOAD] * 2
        + ["long " * 4_000_000]
    )
    rows = [
        (page_id, f"https://example.org/{page_id}", page)
        for page_id, page in zip(original_ids, pages, strict=True)
    ]
    rows += [
        rows[1],
        rows[2],
        *((page_id, "https://example.org/hot", PAGE) for page_id in range(100, 400)),
    ]
    expected = [
        (
            page_id,
            url,
            page or "",
            "revisit" if original_ids.get(page_id, 3) else "response",
            original_ids.get(page_id, 3),
        )
        for page_id, url, page in rows
    ]
    assert Counter(
        collect_sorted_rows(round_trip_warc(spark, rows, tmp_path / "archives"))
    ) == Counter(expected)


def test_each_record_is_a_gzip_member_and_a_revisit_has_no_payload(spark, tmp_path):
    rows = [(1, None, PAGE), (2, "https://example.org/a b\r\nWARC-Type: forged", PAGE)]
    round_trip_warc(spark, rows, tmp_path / "first")
    response, revisit = sorted(iter_gzip_members(tmp_path / "first"))
    assert response.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith(f"\n{PAGE}\r\n\r\n".encode())
    (response_headers, _), (revisit_headers, payload) = parse_records(
        [response[:7], b"", response[7:] + revisit]
    )
    assert (
        payload == b""
        and revisit_headers[b"warc-type"] == b"revisit"
        and revisit_headers[b"warc-date"] == b"2026-02-01T00:00:00Z"
    )
    assert (
        revisit_headers[b"warc-refers-to"]
        == response_headers[b"warc-record-id"]
        != revisit_headers[b"warc-record-id"]
    )
    assert revisit_headers[b"warc-refers-to-target-uri"] == b"about:blank"
    assert (
        revisit_headers[b"warc-payload-digest"]
        == response_headers[b"warc-payload-digest"]
    )
    assert re.fullmatch(
        rb"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
        revisit_headers[b"warc-record-id"],
    )

    round_trip_warc(spark, rows, tmp_path / "second")
    assert sorted(iter_gzip_members(tmp_path / "second")) == [response, revisit]
    with pytest.raises(ValueError, match="stated length"):
        list(parse_records([response[:-9]]))


def build_resource_record(page_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Page-ID: {page_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_reads_binary_payloads_from_gzip_and_plain_files_across_batch_boundaries(
    spark, tmp_path
):
    blocks = [
        b"",
        b"\r",
        b"\n",
        b"\r\n",
        b"\xef\xbb\xbf\xff\n\xef\xbb\xbf",
        random.Random(0).randbytes(200_000),
    ]
    for file_index, name in enumerate(["a.warc.gz", "b.warc.gz", "c.warc", "d.warc"]):
        content = b"".join(
            build_resource_record(10 * file_index + n, block)
            for n, block in enumerate(blocks)
        )
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = {
        10 * file_index + n: block
        for file_index in range(4)
        for n, block in enumerate(blocks)
    }
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionBytes": "50k",
    }
    for conf in (small_batch_conf, {"spark.sql.files.minPartitionNum": "1"}):
        with settings(spark, conf):
            assert (
                dict(
                    read_archives(spark, str(tmp_path))
                    .select("page_id", "payload")
                    .collect()
                )
                == expected
            )


def test_rejects_truncated_gzip_file(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(build_resource_record(1, b"one"))
        + gzip.compress(build_resource_record(2, b"two"))[:11]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip_warc(spark, [], tmp_path / "archives").count() == 0
