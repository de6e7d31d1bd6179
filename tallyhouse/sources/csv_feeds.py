"""Read and write CSV feeds: one folder per feed, UTF-8, a header row, columns mapped by position.

Quotes inside a field are escaped by doubling, and backslashes are literal. An unquoted empty field
is null and a quoted one is the empty string. Fields may contain line breaks, so files are not
splittable: the file count determines read parallelism, and senders should avoid very large files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.lazy import LazyMapping, Tables, memoize, map_concurrently
from tallyhouse.model.feeds import FEEDS
from tallyhouse.model.table import TEXT, Table
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize
from tallyhouse.sources import csv_dialect
from tallyhouse.sources.files import Folder, WrongFolderError

RECORDS_PER_FILE = 100_000
FILES_PER_BATCH = 10_000

_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8", "timeZone": "UTC"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSx",
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
}
# Spark reads a quoted empty field as null unless nullValue is set to something else. This sentinel
# uses Unicode noncharacters, which never appear in source data.
_READ_OPTIONS = {
    **_DIALECT,
    "nullValue": "\ufdd0\ufdd1",
    "multiLine": "true",
    "recursiveFileLookup": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Alternative file or folder name accepted for each feed.
FEED_ALIASES = dict(
    zip(FEEDS, ("user_profiles", "nodes", "tasks", "jobs", "operations"))
)

_EXTENSION = re.compile(r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$")
# Matches the error messages raised when a Spark job fails on a malformed record.
_PARSE_ERROR_PATTERN = re.compile(
    r"(?:Malformed CSV record: |Unescaped quote character |\w+ is not of type ).{0,200}"
)
_LINES_PER_FILE_BITS = 40


class FeedError(ValueError):
    """Raised when a delivery cannot be loaded. ``feed`` is None if the offending entry matches no known feed."""

    def __init__(self, feed: str | None, cause: str) -> None:
        super().__init__(f"{feed or 'the delivery'}: {cause}")
        self.feed, self.cause = feed, cause


@contextmanager
def damage_blamed_on(feed: str) -> Iterator[None]:
    """Re-raise Spark failures caused by malformed records as a ``FeedError`` for ``feed``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if error_match := _PARSE_ERROR_PATTERN.search(str(exc)):
            raise FeedError(feed, error_match[0].partition(" SQLSTATE")[0]) from exc
        raise


def write_feed(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files of at most ``RECORDS_PER_FILE`` records to a new folder, without a shuffle."""
    df.write.options(**_WRITE_OPTIONS).csv(path, compression=compression)


def write_feeds(
    spark: SparkSession, feeds: Tables, feed_dir: str, compression: str | None = None
) -> None:
    """Write each feed to a new ``<feed_dir>/<feed>`` folder."""

    def write(name: str) -> None:
        write_feed(FEEDS[name].conform(feeds[name]), f"{feed_dir}/{name}", compression)

    map_concurrently(spark, feeds, write)


def land_deliveries(df: DataFrame, path: str) -> None:
    """Append CSV files, partitioned by delivery, to a landing folder that a stream may be reading."""
    output_df = df.withColumn("delivery", F.unix_micros("batch_ts")).hint("rebalance")
    output_df.write.options(**_WRITE_OPTIONS).partitionBy("delivery").csv(
        path, mode="append"
    )


def get_payload_table(feed: Table) -> Table:
    """Return the feed's table definition without ``line_id`` and ``batch_ts``."""
    return Table(feed.name, {name: feed.columns[name] for name in feed.attributes})


def read_feed(spark: SparkSession, feed: Table, path: str) -> DataFrame:
    """Read a feed's CSV files. A malformed record fails the job regardless of which columns are selected."""
    return _read_with_files(spark, feed, path).drop("file")


def _read_with_files(spark: SparkSession, feed: Table, path: str) -> DataFrame:
    _require_closed_quotes(spark, feed.name, [path])
    return _cast_strict(
        spark.read.schema(_string_schema(feed)).options(**_READ_OPTIONS).csv(path), feed
    )


def _string_schema(feed: Table) -> str:
    return ", ".join(f"`{name}` string" for name in feed.columns)


def _cast_strict(raw_df: DataFrame, feed: Table) -> DataFrame:
    file_path = F.col("_metadata.file_path")

    def cast_column(name: str, data_type: str) -> Column:
        error_message = F.concat(
            F.lit(f"{name} is not of type {data_type}: "),
            name,
            F.lit(" in "),
            file_path,
        )
        cast_error = F.when(F.isnotnull(name), F.raise_error(error_message))
        return (
            F.col(name)
            if data_type == TEXT
            else F.coalesce(
                csv_dialect.typed(F.col(name), data_type), cast_error
            ).alias(name)
        )

    # Column pruning does not apply to a generator's input, so every field is cast exactly once.
    record = F.struct(
        *(cast_column(name, data_type) for name, data_type in feed.columns.items()),
        file_path.alias("file"),
    )
    return raw_df.select(F.inline(F.array(record)))


def _require_closed_quotes(
    spark: SparkSession, feed: str, paths: Sequence[str]
) -> None:
    """Raise ``FeedError`` on an unclosed quote, which would make the parser read the rest of the file as one field."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    unbalanced_lines = lines.filter(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    for file, _ in (
        unbalanced_lines.groupBy("_metadata.file_path")
        .count()
        .filter("count % 2 = 1")
        .take(1)
    ):
        raise FeedError(feed, f"a quote is never closed in {file}")


def read_unnumbered_feed(
    spark: SparkSession, feed: Table, path: str, delivered_at: datetime
) -> DataFrame:
    """Read files that lack ``line_id`` and ``batch_ts`` and add both, numbering rows by file name, then position."""
    # Each file is read sequentially by a single task, so its rows get consecutive positions.
    df = _read_with_files(spark, get_payload_table(feed), path).withColumn(
        "position", F.monotonically_increasing_id()
    )
    with damage_blamed_on(feed.name):
        df = materialize(df)
    file_offsets = df.groupBy("file").agg(F.min("position").alias("first_position"))
    numbered_files = file_offsets.withColumn(
        "file_number", F.row_number().over(Window.orderBy("file")).cast("bigint") - 1
    )
    line_id = F.expr(
        f"shiftleft(file_number, {_LINES_PER_FILE_BITS}) + position - first_position + 1"
    )
    joined_df = df.join(broadcast_if_small(numbered_files), "file")
    return feed.conform(
        joined_df.withColumns(
            {"line_id": line_id, "batch_ts": timestamp_literal(delivered_at)}
        )
    )


def read_feed_folder(
    spark: SparkSession, feed_dir: str, delivered_at: datetime | None = None
) -> Tables:
    """Read the five feeds in ``feed_dir``, each from a folder or optionally compressed CSV file named after it.

    Raises ``FeedError`` for a missing or duplicate feed, or an unexpected entry. Empty feeds are valid.
    Pass ``delivered_at`` for files with only payload columns; ``line_id`` and ``batch_ts`` are then added on read.
    """
    paths = _locate_feeds(Folder(spark, feed_dir))

    def read(name: str) -> DataFrame:
        if delivered_at is None:
            return read_feed(spark, FEEDS[name], paths[name])
        return read_unnumbered_feed(spark, FEEDS[name], paths[name], delivered_at)

    read_all_feeds = memoize(lambda: map_concurrently(spark, FEEDS, read))
    return LazyMapping(FEEDS, lambda name: read_all_feeds()[name])


def _locate_feeds(folder: Folder) -> dict[str, str]:
    feed_by_name = {
        name: feed for feed, alias in FEED_ALIASES.items() for name in (feed, alias)
    }
    feed_by_entry = {
        entry: feed_by_name.get(_EXTENSION.sub("", entry)) for entry in folder.names()
    }
    if not any(feed_by_entry.values()):
        raise WrongFolderError(f"{folder.path} holds none of {', '.join(FEEDS)}")
    for feed in (*FEEDS, None):
        entries = [entry for entry in feed_by_entry if feed_by_entry[entry] == feed]
        if feed and not entries:
            raise FeedError(
                feed, f"not found among {', '.join(feed_by_entry)} in {folder.path}"
            )
        if len(entries) > bool(feed):
            raise FeedError(
                feed,
                f"{'delivered twice' if feed else 'not a feed'}: {', '.join(entries)}",
            )
    return {feed: folder / entry for entry, feed in feed_by_entry.items()}


def read_feed_permissive(spark: SparkSession, feed: Table, path: str) -> DataFrame:
    """Read all records of a feed, adding a ``verdict``: 'accepted', 'bad_quote', 'wrong_field_count' or 'bad_value'.

    Rejected records keep their ``raw_text`` and any fields that could be parsed. Recovering from an
    unclosed quote requires lookahead, so each task holds a whole file in memory.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    raw_df = files.select(
        F.posexplode(csv_dialect.split_records("value")).alias("place", "raw_text")
    ).filter("place > 0")
    split_df = raw_df.withColumn("fields", csv_dialect.split_fields("raw_text"))
    parsed_df = split_df.withColumns(
        {name: F.get("fields", index) for index, name in enumerate(feed.columns)}
    )
    verdict = (
        F.when(~csv_dialect.has_valid_quotes("raw_text"), "bad_quote")
        .when(F.size("fields") != len(feed.columns), "wrong_field_count")
        .when(~csv_dialect.all_fields_valid(feed), "bad_value")
        .otherwise("accepted")
    )
    classified_df = parsed_df.withColumn("verdict", verdict)
    corrupt_record = F.expr("if(verdict = 'accepted', NULL, raw_text) AS raw_text")
    return materialize(
        classified_df.select(
            *csv_dialect.typed_columns(feed), corrupt_record, "verdict"
        )
    )


def read_feed_stream(
    spark: SparkSession,
    feed_names: Sequence[str],
    landing_dir: str,
    files_per_batch: int,
) -> DataFrame:
    """Read the ``<landing_dir>/<feed>`` folders as one stream. Use ``extract_feed_lines`` to split it by feed."""

    def read_stream(name: str) -> DataFrame:
        feed = FEEDS[name]
        reader = spark.readStream.options(
            **_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
        )
        df = _cast_strict(
            reader.schema(_string_schema(feed)).csv(f"{landing_dir}/{name}"), feed
        )
        null_cols = (F.lit(None).alias(other) for other in feed_names if other != name)
        return df.select("file", F.struct(*feed.columns).alias(name), *null_cols)

    return union_all(map(read_stream, feed_names))


def extract_feed_lines(micro_batch: DataFrame, feed_name: str) -> DataFrame:
    """Extract one feed's rows from a ``read_feed_stream`` micro-batch. Raises ``FeedError`` on an unclosed quote."""
    feed_df = micro_batch.filter(F.isnotnull(feed_name))
    escaped_paths = [
        re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(file))
        for (file,) in feed_df.select("file").distinct().collect()
    ]
    if escaped_paths:
        _require_closed_quotes(feed_df.sparkSession, feed_name, escaped_paths)
    return feed_df.select(f"{feed_name}.*")
