"""Node price history. The store and the node dimension keep only the latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model.entities import NODES
from tallyhouse.model.feeds import ARRIVAL_KEY, NODE_PRICE_COLUMNS
from tallyhouse.operators.history import rebuild_history
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.store.screening import trim_keys


def rebuild_price_history(node_feed_rows: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 history of each node's three prices from its last valid row in each delivery."""
    valid_rows = trim_keys(node_feed_rows.filter(NODES.sound)).select(
        "node_code", "created_at", *ARRIVAL_KEY, *NODE_PRICE_COLUMNS
    )
    return rebuild_history(
        get_latest_records(valid_rows, ["node_code", "batch_ts"], ["line_id"]),
        "node_code",
        NODE_PRICE_COLUMNS,
    )
