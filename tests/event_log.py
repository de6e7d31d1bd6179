"""Capture Spark task metrics and query plans by enabling event logging for a block of code."""

import json
from contextlib import contextmanager
from dataclasses import dataclass, field


@dataclass
class CapturedEvents:
    """Spark listener events from a ``recorded`` block, populated after the block exits."""

    events: list = field(default_factory=list)

    def _total(self, group, metric):
        return sum(
            event["Task Metrics"][group][metric]
            for event in self.events
            if "Task Metrics" in event
        )

    @property
    def shuffled_rows(self):
        return self._total("Shuffle Write Metrics", "Shuffle Records Written")

    @property
    def shuffled_bytes(self):
        return self._total("Shuffle Write Metrics", "Shuffle Bytes Written")

    @property
    def written_rows(self):
        return self._total("Output Metrics", "Records Written")

    @property
    def plan_steps(self):
        """The nodes of every executed physical plan, including those upstream of a checkpoint or write."""
        nodes = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes.extend(node["children"])
        return nodes


@contextmanager
def recorded(spark, folder):
    """Capture the block's Spark events, logging them to ``folder``, which must not already exist."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    captured = CapturedEvents()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    spark_context.addSparkListener(listener)
    try:
        yield captured
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    with open(folder / "block", encoding="utf-8") as log_file:
        captured.events = [json.loads(line) for line in log_file]
