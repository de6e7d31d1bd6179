"""Group feeds by delivery. A delivery consists of all rows in the five feeds with the same ``batch_ts``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import from_micros, timestamp_literal
from tallyhouse.lazy import LazyMapping, Tables
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.csv_feeds import read_feed_folder
from tallyhouse.sources.files import Folder

_FOLDER_NAME_FORMAT = "%Y%m%dT%H%M%SZ"


def delivery_times(feeds: Tables) -> list[datetime]:
    """Return the distinct delivery timestamps in the staged feeds, oldest first."""
    timestamps = union_all(
        df.selectExpr("unix_micros(batch_ts) AS micros") for df in feeds.values()
    ).distinct()
    return sorted(from_micros(row.micros) for row in timestamps.collect())


def split_by_delivery(feeds: Tables) -> dict[datetime, Tables]:
    """Split the staged feeds by delivery timestamp."""

    def get_delivery(batch_ts: datetime) -> Tables:
        return LazyMapping(
            feeds,
            lambda name: feeds[name].filter(
                F.col("batch_ts") == timestamp_literal(batch_ts)
            ),
        )

    return {batch_ts: get_delivery(batch_ts) for batch_ts in delivery_times(feeds)}


def read_inbox_deliveries(
    spark: SparkSession, inbox_dir: str, numbered: bool = True
) -> dict[datetime, Tables]:
    """Read the deliveries in an inbox. Each is a folder of CSV feeds named by timestamp, e.g. 20260205T000000Z.

    ``numbered`` indicates whether the files begin with the ``line_id`` and ``batch_ts`` columns.
    """
    inbox = Folder(spark, inbox_dir)
    timestamps = {
        name: datetime.strptime(name, _FOLDER_NAME_FORMAT).replace(tzinfo=timezone.utc)
        for name in inbox.names()
    }
    return {
        batch_ts: read_feed_folder(spark, inbox / name, None if numbered else batch_ts)
        for name, batch_ts in timestamps.items()
    }
