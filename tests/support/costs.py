"""Collect Spark job metrics from an event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield metric totals for the jobs run inside the block. The counter is populated only when the block exits."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "jobs",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty(60_000)
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        with (Path(log_dir) / "jobs").open() as log:
            for line in log:
                metrics["plans_with_broadcast"] += "BroadcastExchange" in line
                if "SparkListenerTaskEnd" in line and (
                    task_metrics := json.loads(line).get("Task Metrics")
                ):
                    metrics["read_rows"] += task_metrics["Input Metrics"][
                        "Records Read"
                    ]
                    metrics["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
                    metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ]
                    metrics["written_bytes"] += task_metrics["Output Metrics"][
                        "Bytes Written"
                    ]
                    metrics["driver_bytes"] += task_metrics["Result Size"]
