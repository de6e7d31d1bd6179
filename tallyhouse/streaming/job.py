"""Run streaming jobs with exactly-once micro-batch processing across restarts and failures."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.model.table import Table
from tallyhouse.sources.csv_feeds import (
    FILES_PER_BATCH,
    extract_feed_lines,
    read_feed_stream,
)
from tallyhouse.sources.layer import Batch, Guard, Layer, Snapshot


@dataclass(frozen=True)
class StreamJob:
    """A streaming job in which ``select`` applies a stateless transformation to the lines of ``feeds``.

    ``absorb`` merges one micro-batch of the resulting rows into ``tables``.
    """

    feeds: tuple[str, ...]
    tables: Mapping[str, Table]
    select: Callable[..., DataFrame]
    absorb: Callable[[Batch, DataFrame], None]

    def start(
        self,
        spark: SparkSession,
        landing_dir: str,
        output_dir: str,
        *,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        guard: Guard | None = None,
    ) -> StreamingQuery:
        """Stream the CSV files under ``<landing_dir>/<feed>``, resuming from the checkpoint if one exists.

        The query polls for files every ``interval``. Without an interval, it processes the available files and stops.
        """
        layer = Layer(spark, output_dir, self.tables, guard)

        def process_micro_batch(batch_df: DataFrame, epoch_id: int) -> None:
            batch = layer.begin()
            # After a failure, Spark may replay a micro-batch that has already been published.
            if epoch_id != batch.previous.notes.get("epoch"):
                self.absorb(
                    batch,
                    self.select(
                        *(extract_feed_lines(batch_df, feed) for feed in self.feeds)
                    ),
                )
                batch.publish(epoch=epoch_id)

        return (
            read_feed_stream(spark, self.feeds, landing_dir, files_per_batch)
            .writeStream.foreachBatch(process_micro_batch)
            .option("checkpointLocation", layer.folder / "_progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def published(self, spark: SparkSession, output_dir: str) -> Snapshot:
        """Return a snapshot of the job's tables as of the latest completed micro-batch."""
        return Layer(spark, output_dir, self.tables).snapshot()
