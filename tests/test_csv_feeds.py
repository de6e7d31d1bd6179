import gzip
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.model.feeds import ARRIVAL_KEY
from tallyhouse.model.table import Table
from tallyhouse.sources.csv_feeds import (
    FeedError,
    damage_blamed_on,
    read_feed,
    read_feed_folder,
    read_unnumbered_feed,
    write_feed,
)
from tallyhouse.store.salvage import salvage_feed
from tallyhouse.streaming.ingest import ingest_job
from tests.sample_feeds import FIRST_DELIVERY, write_delivery
from tests.support import parse_utc_timestamp, create_df, collect_sorted_rows

NOTES = Table(
    "notes",
    dict(line_id="bigint", batch_ts="timestamp", amount="decimal(14,2)", note="string"),
    ARRIVAL_KEY,
)
HEADER = "line_id,batch_ts,amount,note\n"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    notes = [
        None,
        "",
        " ",
        "\tx ",
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        'x\\"',
        "\\",
        "#",
        "\x00",
        "é😀",
        "x,\n" * 20_000,
    ]
    rows = [
        (n, parse_utc_timestamp("2026-02-03 04:05:06.000007"), Decimal("-0.10"), note)
        for n, note in enumerate(notes)
    ]
    write_feed(create_df(spark, NOTES.schema, rows), f"{tmp_path}/notes")
    assert collect_sorted_rows(read_feed(spark, NOTES, f"{tmp_path}/notes")) == rows


def test_reads_upstream_csv_dialect(spark, tmp_path):
    text = (
        HEADER
        + '1,2026-02-03 04:05:06+00,1.50,""\n2,2026-02-03 06:05:06.12+02,,\n3,,,"say ""a,b"" \\"'
    )
    (tmp_path / "notes.csv").write_bytes(text.replace("\n", "\r\n").encode())
    assert collect_sorted_rows(read_feed(spark, NOTES, str(tmp_path))) == [
        (1, parse_utc_timestamp("2026-02-03 04:05:06"), Decimal("1.50"), ""),
        (2, parse_utc_timestamp("2026-02-03 04:05:06.12"), None, None),
        (3, None, None, 'say "a,b" \\'),
    ]


# Synthetic, intentionally malformed records.
MALFORMED_LINES = {
    "2,,n/a,x": "bad_value",
    '2,,"12,50",x': "bad_value",
    "2,,1e3,x": "bad_value",
    "2,2026-02-30 00:00:00+00,,x": "bad_value",
    "2,2026,,x": "bad_value",
    "2,04:05:06,,x": "bad_value",
    "2,,": "wrong_field_count",
    "2,,,x,y": "wrong_field_count",
    '2,,,"cut': "bad_quote",
    '2,,,"closed"early': "bad_quote",
}


@pytest.mark.parametrize("record", [*MALFORMED_LINES, '2,,,"cut\n3,,,"cut again'])
def test_malformed_record_fails_read_despite_column_pruning(spark, tmp_path, record):
    (tmp_path / "notes.csv").write_text(f"{HEADER}1,,,a\n{record}\n4,,,b\n")
    with pytest.raises(FeedError) as exc_info, damage_blamed_on(NOTES.name):
        read_feed(spark, NOTES, str(tmp_path)).select("line_id").collect()
    assert exc_info.value.feed == "notes"


@pytest.mark.parametrize("last_field", ['"12,50",,,,,', ",,,,2026,", ',,,,,"cut'])
def test_malformed_record_fails_streaming_query(spark, tmp_path, last_field):
    landing_dir = tmp_path / "landing" / "feed_operations"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a [1] 50%.csv").write_text(
        f"header\n1,2026-02-03 04:05:06+00,payout,x,,,,,{last_field}\n"
    )
    with pytest.raises(StreamingQueryException, match="is not of type|never closed"):
        ingest_job().start(
            spark, f"{tmp_path}/landing", f"{tmp_path}/out"
        ).awaitTermination()
    assert not ingest_job().published(spark, f"{tmp_path}/out").version


def test_salvage_recovers_after_each_type_of_malformed_record(spark, tmp_path):
    valid_records = ["1,,,plain", '1,,,"quoted, ""twice""\r\nover"']
    (tmp_path / "notes.csv").write_bytes(
        (
            HEADER
            + "".join(
                "\r\n".join([record, *valid_records, ""]) for record in MALFORMED_LINES
            )
        ).encode()
    )
    salvaged = salvage_feed(spark, NOTES, f"{tmp_path}/notes.csv", f"{tmp_path}/out")
    assert (
        dict(collect_sorted_rows(salvaged["malformed"].select("raw_text", "verdict")))
        == MALFORMED_LINES
    )
    note_counts_df = salvaged["accepted"].groupBy("note").count()
    assert collect_sorted_rows(note_counts_df) == [
        ("plain", len(MALFORMED_LINES)),
        ('quoted, "twice"\r\nover', len(MALFORMED_LINES)),
    ]


def test_salvage_preserves_adjacent_records_and_malformed_raw_text(spark, tmp_path):
    # Records 2 to 4 are synthetic and intentionally malformed.
    long_record = '2,,n/a,"' + 'a,""\n' * 10_000 + '"'
    (tmp_path / "notes.csv").write_text(
        HEADER + "\n".join(['1,,,"a\nb"', long_record, "3,,", '4,,,",",x', "5,,,"])
    )
    salvaged = salvage_feed(spark, NOTES, f"{tmp_path}/notes.csv", f"{tmp_path}/out")
    assert collect_sorted_rows(salvaged["accepted"].select("line_id", "note")) == [
        (1, "a\nb"),
        (5, None),
    ]
    assert collect_sorted_rows(salvaged["malformed"].drop("batch_ts")) == [
        (2, "bad_value", long_record),
        (3, "wrong_field_count", "3,,"),
        (4, "wrong_field_count", '4,,,",",x'),
    ]


def test_unnumbered_lines_are_ordered_by_file_then_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("amount,note\n,first\n,second\n")
    (tmp_path / "b.csv").write_text(
        "amount,note\n,third\n,fourth\n,fifth and longest\n"
    )
    rows = collect_sorted_rows(
        read_unnumbered_feed(
            spark, NOTES, str(tmp_path), parse_utc_timestamp("2026-02-05")
        )
    )
    assert [row[3] for row in rows] == [
        "first",
        "second",
        "third",
        "fourth",
        "fifth and longest",
    ]
    assert {row[1] for row in rows} == {parse_utc_timestamp("2026-02-05")}


def test_rejects_folder_without_feeds(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed_folder(spark, str(tmp_path))


def test_reads_compressed_feed_and_rejects_missing_duplicate_or_unknown_feeds(
    spark, tmp_path
):
    folder = tmp_path / "feeds"
    write_delivery(FIRST_DELIVERY, folder)

    def get_rejected_feed():
        with pytest.raises(FeedError) as exc_info:
            read_feed_folder(spark, str(folder))
        return exc_info.value.feed

    csv_path = folder / "feed_operations.csv"
    (folder / "operations.csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    assert get_rejected_feed() == "feed_operations"
    csv_path = csv_path.rename(folder / "feed_operation.csv")
    assert get_rejected_feed() is None
    csv_path.rename(tmp_path / "elsewhere.csv")
    assert (
        read_feed_folder(spark, str(folder), parse_utc_timestamp("2027-01-05"))[
            "feed_operations"
        ].count()
        == 9
    )
    (folder / "feed_tasks.csv").rename(folder / "feed_task.csv")
    assert get_rejected_feed() == "feed_tasks"
