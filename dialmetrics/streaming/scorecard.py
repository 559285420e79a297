"""The agent scorecard kept current from streaming call and activity logs.

Both logs are read as append-only streams and projected onto one event
shape, so a single stateful aggregation keeps, per tenant, login and day, the
same additive statistics the batch plan computes (call counts, bookings,
wait and time sums). The status flags come from the static lookups through a
stream-static join. A watermark of three days bounds the state: a day's
aggregate is dropped once both logs have brought rows more than three days
newer, and rows arriving later than that are ignored.

Updated aggregates are written per micro-batch (see
:mod:`dialmetrics.streaming.sinks`); the scorecard is assembled from their
current values with the batch plan's roster rule, so after all input it
equals the batch scorecard of every day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialmetrics.operators.agents import accounts
from dialmetrics.operators.statuses import status_flags
from dialmetrics.plans.scorecard import assemble, log_events, stat_aggregates
from dialmetrics.schemas import SCORECARD_COLUMNS, struct_of
from dialmetrics.sources.tables import DialerTables
from dialmetrics.streaming.events import LATENESS, event_instant, read_log_stream
from dialmetrics.streaming.sinks import latest_per_key, newest_batch, read_batch, write_batch

#: One row per tenant, login and day: the additive statistics of both logs.
AGENT_DAY_FACTS = struct_of(
    "call_center string, agent_key string, log_date date, total_calls bigint, "
    "human_answered_calls bigint, drop_calls bigint, adc_calls bigint, activity_rows bigint, "
    "booked_calls bigint, answering_machine_calls bigint, wait_values bigint, talk_sec bigint, "
    "wait_sec bigint, pause_sec bigint, dispo_sec bigint, dead_sec bigint, latest_call timestamp_ntz, latest_activity timestamp_ntz"
)
FACT_KEYS = ["call_center", "agent_key", "log_date"]
LATEST = ["latest_call", "latest_activity"]

#: One row per day seen so far: the newest row of each log on that day.
DAY_PROGRESS = struct_of("log_date date, latest_call timestamp_ntz, latest_activity timestamp_ntz")


def progress_path(facts_path: str) -> str:
    """Where the days seen up to each batch of a facts table are kept."""
    return f"{facts_path.rstrip('/')}_days"


def with_watermark(events: DataFrame) -> DataFrame:
    """One log's events with their instant and a watermark of :data:`LATENESS`.

    Each log has its own, and the slower one counts: a log that runs ahead
    never makes rows of the other late.
    """
    return events.withColumn("event_ts", event_instant(F.col("at"))).withWatermark("event_ts", LATENESS)


def agent_day_updates(events: DataFrame) -> DataFrame:
    """Stateful per-day aggregation of log events.

    ``events`` are :func:`dialmetrics.plans.scorecard.log_events` rows that
    went through :func:`with_watermark`; the
    statistics are the batch plan's, so both paths count alike.
    """
    return (
        events.groupBy("call_center", "agent_key", F.window("event_ts", "1 day"))
        .agg(
            F.min(F.to_date("at")).alias("log_date"), *stat_aggregates(),
            F.max(F.when(F.col("is_call"), F.col("at"))).alias("latest_call"),
            F.max(F.when(F.col("is_activity"), F.col("at"))).alias("latest_activity"),
        )
        .select(*AGENT_DAY_FACTS.fieldNames())
    )


def start_agent_day_facts(
    spark: SparkSession,
    calls_path: str,
    activity_path: str,
    lookups: DialerTables,
    facts_path: str,
    checkpoint_path: str,
    on_batch: Callable[[int], None] | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the aggregation of both log streams into ``facts_path``.

    Facts are written per batch and day. The table of days seen so far goes to
    :func:`progress_path`; each batch reads it as the one before left it.
    Progress (offsets and
    state) is saved under ``checkpoint_path``, so a restarted query resumes
    where it stopped. ``on_batch`` runs after each
    micro-batch's facts are written. With ``available_now`` the query
    processes what has arrived and stops.
    """
    flags = status_flags(lookups.system_statuses, lookups.campaign_statuses)
    calls = read_log_stream(spark, calls_path, "call_log", files_per_trigger)
    activity = read_log_stream(spark, activity_path, "agent_log", files_per_trigger)
    events = log_events(
        calls.where(F.col("call_date").isNotNull()), activity.where(F.col("event_time").isNotNull()), flags,
        prepare=with_watermark,
    )

    def write_days(days: DataFrame, batch_id: int) -> None:
        write_batch(days, batch_id, progress_path(facts_path), DAY_PROGRESS, ["log_date"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, facts_path, AGENT_DAY_FACTS, FACT_KEYS, group_by="log_date")
        updated = read_batch(spark, facts_path, batch_id, AGENT_DAY_FACTS).select(*DAY_PROGRESS.fieldNames())
        seen = read_batch(spark, progress_path(facts_path), batch_id - 1, DAY_PROGRESS).unionByName(updated)
        write_days(seen.groupBy("log_date").agg(*[F.max(c).alias(c) for c in LATEST]), batch_id)
        if on_batch:
            on_batch(batch_id)

    writer = (
        agent_day_updates(events)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_facts(spark: SparkSession, facts_path: str, days: list | None = None) -> DataFrame:
    """Current statistics per tenant, login and day; only the given days' folders when ``days`` is set."""
    where = F.col("log_date").isin(days) if days is not None else None
    return latest_per_key(spark, facts_path, AGENT_DAY_FACTS, FACT_KEYS, where)


def days_seen(spark: SparkSession, facts_path: str) -> DataFrame:
    """Every day with facts so far and the newest row of each log on it."""
    path = progress_path(facts_path)
    return read_batch(spark, path, newest_batch(spark, path), DAY_PROGRESS)


def scorecard_from_facts(facts: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Scorecard rows from agent-day statistics, by the batch plan's roster rule."""
    return assemble(facts, accounts(dialer_users)).select(*SCORECARD_COLUMNS)


def current_scorecard(spark: SparkSession, facts_path: str, dialer_users: DataFrame) -> DataFrame:
    """The scorecard of every day seen so far."""
    return scorecard_from_facts(current_facts(spark, facts_path), dialer_users)
