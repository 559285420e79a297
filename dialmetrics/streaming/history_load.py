"""Streaming daily load: append each day's scorecard to history once the day is final.

A day is final once both logs have brought rows more than three days newer
than its end, or when the input is declared finished. A log that lags behind
holds back the days it may still add to. After each micro-batch the newly final days are scored
from the current agent-day statistics and written to history for the active
tenants. The write replaces those tenant-day partitions, so a batch replayed
after a restart rewrites the same rows instead of doubling them, and a small
table of loaded days keeps each day from being loaded twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialmetrics.operators.tenants import active_tenant_names
from dialmetrics.sinks.history import read_history, replace_history
from dialmetrics.sources.tables import DialerTables
from dialmetrics.streaming.scorecard import (
    LATEST, current_facts, days_seen, scorecard_from_facts, start_agent_day_facts,
)

#: Days after its end by which a day is final.
FINAL_AFTER = dt.timedelta(days=3)


def loaded_days_path(history_path: str) -> str:
    """Where the days already loaded by the stream are recorded."""
    return f"{history_path.rstrip('/')}_stream_loaded_days"


def _loaded_days(spark: SparkSession, history_path: str) -> set[dt.date]:
    try:
        return {r.log_date for r in spark.read.parquet(loaded_days_path(history_path)).collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return set()
        raise


def load_final_days(
    spark: SparkSession,
    facts_path: str,
    lookups: DialerTables,
    registry: DataFrame,
    history_path: str,
    input_finished: bool = False,
) -> list[dt.date]:
    """Score and write every final day not loaded yet; returns the days written.

    Only the table of days and the facts of the newly final days are read, so the cost of a batch does not grow with the stream's history.
    The list of days is bounded by the calendar, not by the data, so it is
    gathered on the driver.
    """
    seen = days_seen(spark, facts_path).collect()
    if not seen:
        return []
    newest = [max((r[c] for r in seen if r[c]), default=dt.datetime.min) for c in LATEST]
    loaded = _loaded_days(spark, history_path)
    final = sorted(
        r.log_date
        for r in seen
        if r.log_date not in loaded
        and (input_finished or min(newest) > dt.datetime.combine(r.log_date, dt.time()) + dt.timedelta(days=1) + FINAL_AFTER)
    )
    if not final:
        return []
    active = active_tenant_names(registry)
    rows = scorecard_from_facts(current_facts(spark, facts_path, final), lookups.dialer_users)
    replace_history(rows.join(active, "call_center", "left_semi"), history_path)
    spark.createDataFrame([(d,) for d in final], "log_date date").write.mode("append").parquet(
        loaded_days_path(history_path)
    )
    return final


def start_streaming_history_load(
    spark: SparkSession,
    calls_path: str,
    activity_path: str,
    lookups: DialerTables,
    registry: DataFrame,
    facts_path: str,
    history_path: str,
    checkpoint_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; after every micro-batch the newly final days reach history."""
    def after_batch(_: int) -> None:
        load_final_days(spark, facts_path, lookups, registry, history_path)

    return start_agent_day_facts(
        spark, calls_path, activity_path, lookups, facts_path, checkpoint_path,
        on_batch=after_batch, files_per_trigger=files_per_trigger, available_now=available_now,
    )


def finish_streaming_history_load(
    spark: SparkSession, facts_path: str, lookups: DialerTables, registry: DataFrame, history_path: str
) -> DataFrame:
    """Declare the input finished: load every remaining day, then return the history."""
    load_final_days(spark, facts_path, lookups, registry, history_path, input_finished=True)
    return read_history(spark, history_path)
