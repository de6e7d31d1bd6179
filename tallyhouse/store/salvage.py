"""Recover well-formed records from a corrupt CSV delivery that the regular load would reject entirely."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.model.table import Table
from tallyhouse.sources.csv_feeds import read_feed_permissive
from tallyhouse.sources.layer import Snapshot, publish_tables


def salvage_feed(
    spark: SparkSession, feed: Table, csv_dir: str, output_dir: str
) -> Snapshot:
    """Publish records that match the feed's schema as ``accepted`` and the raw text of the rest as ``malformed``."""
    records_df = read_feed_permissive(spark, feed, csv_dir)
    tables = {
        "accepted": records_df.filter("verdict = 'accepted'").select(*feed.columns),
        "malformed": records_df.filter("verdict != 'accepted'").select(
            "line_id", "batch_ts", "verdict", "raw_text"
        ),
    }
    return publish_tables(spark, output_dir, tables)


def summarise_salvage(snapshot: Snapshot) -> DataFrame:
    """Return the record count and minimum ``line_id`` per delivery and ``verdict``."""
    accepted_df = snapshot["accepted"].selectExpr(
        "line_id", "batch_ts", "'accepted' AS verdict"
    )
    return (
        accepted_df.unionByName(snapshot["malformed"].drop("raw_text"))
        .groupBy("batch_ts", "verdict")
        .agg(F.expr("count(*) AS record_count"), F.expr("min(line_id) AS min_line_id"))
    )
