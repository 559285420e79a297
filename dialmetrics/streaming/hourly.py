"""Live call volume per tenant and hour from the streaming call log.

A watermarked one-hour window aggregation in update mode: each micro-batch
emits the hours its rows touched with their current totals. Rows up to three
days late still count in their hour; rows with no time are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialmetrics.functions.dates import hour_start
from dialmetrics.operators.metrics import DROP_CODE
from dialmetrics.schemas import struct_of
from dialmetrics.streaming.events import LATENESS, event_instant, read_log_stream
from dialmetrics.streaming.sinks import latest_per_key, write_batch

HOURLY = struct_of("call_center string, window_start timestamp_ntz, calls bigint, drops bigint")
HOURLY_KEYS = ["call_center", "window_start"]


def hourly_updates(calls: DataFrame) -> DataFrame:
    """Calls and dropped calls per tenant and wall-clock hour, as a stateful stream."""
    timed = calls.where(F.col("call_date").isNotNull()).select(
        "call_center",
        "status",
        hour_start(F.col("call_date")).alias("window_start"),
        event_instant(F.col("call_date")).alias("event_ts"),
    )
    return (
        timed.withWatermark("event_ts", LATENESS)
        .groupBy("call_center", F.window("event_ts", "1 hour"))
        .agg(
            F.min("window_start").alias("window_start"),
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("status") == F.lit(DROP_CODE)).alias("drops"),
        )
        .select(*HOURLY.fieldNames())
    )


def start_hourly_call_volume(
    spark: SparkSession,
    calls_path: str,
    out_path: str,
    checkpoint_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the hourly volume stream; progress is saved under ``checkpoint_path``."""
    updates = hourly_updates(read_log_stream(spark, calls_path, "call_log", files_per_trigger))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, out_path, HOURLY, HOURLY_KEYS))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_call_volume(spark: SparkSession, out_path: str) -> DataFrame:
    """Current volume per tenant and hour: ``call_center, window_start, window_end, calls, drops``."""
    current = latest_per_key(spark, out_path, HOURLY, HOURLY_KEYS)
    return current.select(
        "call_center", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "calls", "drops",
    )
