"""Append each line of the event feed to its route table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_count, sum_amount
from tallyhouse.functions.times import date_key, utc_date
from tallyhouse.lazy import Tables, map_concurrently
from tallyhouse.model.table import index_by_name
from tallyhouse.operators.merge import insert_missing, collect_partition_values
from tallyhouse.operators.rows import union_all
from tallyhouse.session import materialize
from tallyhouse.sources.layer import Batch
from tallyhouse.store.routing import ROUTE, ROUTE_TABLES, UNROUTED, route_table
from tallyhouse.streaming.job import StreamJob

_TABLES = index_by_name(*(route_table(route) for route in ROUTE_TABLES))


def ingest_job() -> StreamJob:
    """Build an ingest job that keeps all columns. Lines with an unknown type or no event time go to 'unrouted'."""
    return StreamJob(("feed_operations",), _TABLES, _with_route, _append_new_lines)


def _with_route(lines: DataFrame) -> DataFrame:
    route = F.expr(f"if(event_timestamp IS NULL, '{UNROUTED}', {ROUTE})")
    return lines.withColumns({"route": route, "delivery_key": date_key("batch_ts")})


def _append_new_lines(batch: Batch, lines: DataFrame) -> None:
    deduplicated_df = materialize(lines.distinct())
    # Duplicate lines share a delivery date, so only these partitions need to be scanned.
    partitions = collect_partition_values(deduplicated_df, "delivery_key")

    def append_to_route(route: str) -> None:
        insert_missing(
            batch,
            route,
            deduplicated_df.filter(f"route = '{route}'"),
            against=batch.read(route, partitions),
        )

    map_concurrently(batch.layer.spark, _TABLES, append_to_route)


def daily_volumes(routes: Tables) -> DataFrame:
    """Return the line count, total message length and total amount per route and event date."""
    return (
        union_all(routes[route].withColumn("route", F.lit(route)) for route in _TABLES)
        .groupBy("route", utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.expr("count(*) AS line_count"),
            sum_count(F.length("message")).alias("message_chars"),
            sum_amount("amount").alias("total_amount"),
        )
    )
