"""Split the mixed event feed by record type, without validating its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_key
from tallyhouse.lazy import Tables, map_concurrently
from tallyhouse.model.entities import EVENT_ENTITIES, build_entity_case_sql
from tallyhouse.model.feeds import ARRIVAL_KEY, FEEDS
from tallyhouse.model.table import Table, index_by_name
from tallyhouse.operators.merge import insert_missing
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.layer import Batch

UNROUTED = "unrouted"

# SQL expression that evaluates to a line's route.
ROUTE = build_entity_case_sql(
    EVENT_ENTITIES, lambda event: f"'{event.name}'", otherwise=f"'{UNROUTED}'"
)

_LINE_COLUMNS = FEEDS["feed_operations"].columns


def route_table(name: str, columns: tuple[str, ...] = tuple(_LINE_COLUMNS)) -> Table:
    """Define a table of event lines, partitioned by delivery date."""
    column_types = {
        column: data_type
        for column, data_type in _LINE_COLUMNS.items()
        if column in (*ARRIVAL_KEY, *columns)
    }
    return Table(
        name,
        {**column_types, "delivery_key": "int"},
        key=("line_id",),
        partition="delivery_key",
    )


# Each route keeps the columns its record type uses; unrouted lines keep all columns.
ROUTE_TABLES = index_by_name(
    *(route_table(event.name, event.required) for event in EVENT_ENTITIES),
    route_table(UNROUTED),
)


def route_lines(batch: Batch, lines_df: DataFrame) -> None:
    """Deduplicate lines and insert them into their route tables, skipping those that already exist."""
    dated_df = lines_df.withColumn("delivery_key", date_key("batch_ts"))
    route_filters = {
        **{event.name: event.selects for event in EVENT_ENTITIES},
        UNROUTED: f"{ROUTE} = '{UNROUTED}'",
    }

    def write_route(route: str) -> None:
        insert_missing(
            batch,
            route,
            ROUTE_TABLES[route]
            .conform(dated_df.filter(route_filters[route]))
            .distinct(),
        )

    map_concurrently(lines_df.sparkSession, ROUTE_TABLES, write_route)


def summarise_routes(routes: Tables) -> DataFrame:
    """Return the line count, distinct owner count (job, user or provider) and event time range per delivery and route."""
    owner_sql_by_route = {
        **{event.name: f"trim({event.parent.column})" for event in EVENT_ENTITIES},
        UNROUTED: "string(NULL)",
    }
    lines_df = union_all(
        routes[route].selectExpr(
            "batch_ts",
            f"'{route}' AS route",
            f"{owner_sql} AS owner",
            "event_timestamp",
        )
        for route, owner_sql in owner_sql_by_route.items()
    )
    return lines_df.groupBy("batch_ts", "route").agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT owner) AS owner_count"),
        F.expr("min(event_timestamp) AS first_event"),
        F.expr("max(event_timestamp) AS last_event"),
    )
