"""Run the scheduled pipelines against a data directory, isolated from any production store or warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tallyhouse.lazy import run_concurrently
from tallyhouse.plans.runs import Load, Run, load_store, load_warehouse, run_all
from tallyhouse.session import new_workspace_path
from tallyhouse.sources.csv_feeds import write_feeds
from tallyhouse.sources.data_folder import read_feeds, read_history, read_records
from tallyhouse.store.load import open_store
from tallyhouse.store.records import normalise_records
from tallyhouse.warehouse.load import FactPolicy


class ScenarioWorkspace:
    """A new workspace with feed, store and warehouse directories that reads its inputs from a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        workspace_dir = new_workspace_path(spark, "rehearsal")
        self.spark = spark
        self.data_dir = data_dir
        self.feed_dir = f"{workspace_dir}/feeds"
        self.store_dir = f"{workspace_dir}/store"
        self.warehouse_dir = f"{workspace_dir}/warehouse"
        self.records = read_records(spark, data_dir)

    def deliver_feeds(self) -> ScenarioWorkspace:
        """Write the staged feeds to the feed directory as gzipped CSV files."""
        write_feeds(
            self.spark,
            read_feeds(self.spark, self.data_dir),
            self.feed_dir,
            compression="gzip",
        )
        return self

    def load_store(self) -> Load:
        """Load the delivered feeds into the store."""
        return load_store(
            self.spark, self.feed_dir, self.store_dir, initial_records=self.records
        )

    def build_warehouse(self, batch_time: datetime) -> Load:
        """Load the warehouse directly from the data directory's records."""
        history = read_history(self.spark, self.data_dir)
        return load_warehouse(
            self.spark,
            self.data_dir,
            self.warehouse_dir,
            batch_time,
            initial_history=history,
        )

    def refresh_warehouse(
        self, first_time: datetime, batch_time: datetime, fact_policy: FactPolicy
    ) -> tuple[Load, Load]:
        """Build the warehouse from the initial store, load the feeds into the store, then refresh the warehouse."""
        run_warehouse_load = partial(
            load_warehouse, self.spark, self.store_dir, self.warehouse_dir
        )
        initial_batch = open_store(self.spark, self.store_dir).begin(
            normalise_records(self.records)
        )
        initial_snapshot, _ = run_concurrently(
            self.spark, initial_batch.publish, self.deliver_feeds
        )
        history = read_history(self.spark, self.data_dir)
        initial_load, _ = run_concurrently(
            self.spark,
            lambda: run_warehouse_load(
                first_time,
                initial_history=history,
                store_version=initial_snapshot.version,
            ),
            self.load_store,
        )
        return initial_load, run_warehouse_load(batch_time, facts=fact_policy)

    def run_all(self, batch_time: datetime) -> Run:
        """Run the full pipeline on the delivered feeds: store, warehouse and views."""
        history = read_history(self.spark, self.data_dir)
        dirs = (self.feed_dir, self.store_dir, self.warehouse_dir)
        return run_all(
            self.spark,
            *dirs,
            batch_time,
            initial_records=self.records,
            initial_history=history,
        )
