"""Collect Spark task metrics for a workload from a dedicated event log."""

import json
import tempfile
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class TaskMetrics:
    shuffled_rows: int
    shuffled_bytes: int
    task_memory: int


def collect_task_metrics(spark, workload):
    """Run ``workload`` and return its total shuffle writes and highest per-task peak memory."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            workload()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    shuffle_metrics = [task["Shuffle Write Metrics"] for task in task_metrics]
    return TaskMetrics(
        sum(shuffle["Shuffle Records Written"] for shuffle in shuffle_metrics),
        sum(shuffle["Shuffle Bytes Written"] for shuffle in shuffle_metrics),
        max(task["Peak Execution Memory"] for task in task_metrics),
    )
