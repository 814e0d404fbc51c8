"""Measure a job's row distribution across tasks using the Spark event log."""

import json
from dataclasses import dataclass
from pathlib import Path

SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@dataclass
class PeakMetrics:
    rows_into_one_task: int = 0
    memory_of_one_task: int = 0
    rows_out_of_one_operator: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    rows_read: int = 0


def measure_peak_metrics(spark, job) -> PeakMetrics:
    """Run `job` and return its task and operator peaks and I/O totals from the Spark event log."""
    [event_log] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = event_log.stat().st_size
    job()
    listener_bus.waitUntilEmpty()

    metrics = PeakMetrics()
    with event_log.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task_metrics = json.loads(line).get("Task Metrics", {})
                rows = task_metrics.get("Shuffle Read Metrics", {}).get(
                    "Total Records Read", 0
                )
                metrics.rows_into_one_task = max(metrics.rows_into_one_task, rows)
                peak_memory = task_metrics.get("Peak Execution Memory", 0)
                metrics.memory_of_one_task = max(
                    metrics.memory_of_one_task, peak_memory
                )
                shuffle_write = task_metrics.get("Shuffle Write Metrics", {})
                metrics.shuffled_rows += shuffle_write.get("Shuffle Records Written", 0)
                metrics.shuffled_bytes += shuffle_write.get("Shuffle Bytes Written", 0)
                metrics.rows_read += task_metrics.get("Input Metrics", {}).get(
                    "Records Read", 0
                )
            elif line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                accumulables = json.loads(line)["Stage Info"]["Accumulables"]
                rows = [
                    int(m["Value"])
                    for m in accumulables
                    if m["Name"] == "number of output rows"
                ]
                metrics.rows_out_of_one_operator = max(
                    [metrics.rows_out_of_one_operator, *rows]
                )
    return metrics
