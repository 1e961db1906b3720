"""Collect shuffle metrics for Spark jobs from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    most_rows_in_a_task: int = 0

    def add_task(self, task_metrics: dict) -> None:
        writes = task_metrics["Shuffle Write Metrics"]
        reads = task_metrics["Shuffle Read Metrics"]
        self.shuffled_bytes += writes["Shuffle Bytes Written"]
        self.shuffled_rows += writes["Shuffle Records Written"]
        self.most_rows_in_a_task = max(
            self.most_rows_in_a_task, reads["Total Records Read"]
        )


@contextmanager
def measured_traffic(spark: SparkSession, folder: Path) -> Iterator[IOMetrics]:
    """Yield shuffle metrics for jobs run in the ``with`` block, populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = folder / "events"
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "traffic", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = IOMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "traffic").read_text().splitlines()):
        if "Task Metrics" in event:
            metrics.add_task(event["Task Metrics"])
