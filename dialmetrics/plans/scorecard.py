"""The daily agent scorecard, computed in one scan per log and one aggregation.

Plan (``day`` may span several days; ``log_date`` is part of every key):

1. Filter both logs to the day window; the bounds are pushed into the scans.
2. Project both onto one event shape and union them (no shuffle).
3. Join the events to the per-tenant status flags, one row per code, so no
   row is multiplied. The flags come from small lookups and are broadcast by
   the planner under its size threshold; above it Spark falls back to a
   shuffle join on ``(call_center, status)``.
4. Aggregate by ``(call_center, log_date, agent)``: call counts from call
   events, bookings, answering-machine outcomes, wait statistics and the
   five time sums from activity events. Partial aggregation runs before the
   single shuffle, so a hot tenant or agent reaches the exchange as one row
   per task.
5. Keep agent-days with activity and join them to the accounts (one row per
   name, carrying the login's number of account rows): this is the roster.

Results keep the metric rules of the dialer's own report: counts come from
the call log except bookings and answering-machine outcomes, which come from
the activity log; dialer hours add five separately skipped sums and are
multiplied by the number of account rows of the login.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.numbers import ratio_half_up
from dialmetrics.functions.text import MatchKey, exact_key, lenient_key
from dialmetrics.operators.agents import accounts
from dialmetrics.operators.metrics import (
    ADC_CODE,
    ANSWERING_MACHINE_CODE,
    DROP_CODE,
    TIME_COLUMNS,
)
from dialmetrics.operators.statuses import status_flags
from dialmetrics.operators.windows import day_window
from dialmetrics.schemas import SCORECARD_COLUMNS
from dialmetrics.sources.tables import DialerTables

_COUNTS = (
    "total_calls", "human_answered_calls", "drop_calls", "booked_calls",
    "answering_machine_calls", "adc_calls",
)

#: Additive statistics of one agent-day (or agent-period), as produced by :func:`agent_day_stats`.
STATS = (
    "total_calls", "human_answered_calls", "drop_calls", "adc_calls", "activity_rows",
    "booked_calls", "answering_machine_calls", "wait_values", *TIME_COLUMNS,
)


def log_events(
    calls: DataFrame,
    activity: DataFrame,
    flags: DataFrame,
    key: MatchKey = exact_key,
    prepare: Callable[[DataFrame], DataFrame] = lambda events: events,
) -> DataFrame:
    """Both logs as one table of events with the flags of their status code.

    Columns: ``call_center, agent_key, at`` (the row's time), ``is_call``,
    ``is_activity``, ``status_key``, ``human_answered``, ``sale`` and the five
    time columns (NULL on call events). Works on batch and streaming logs;
    ``prepare`` is applied to the events of each log before they are joined.
    """
    nothing = F.lit(None).cast("int")
    call_events = calls.select(
        "call_center",
        key(F.col("user")).alias("agent_key"),
        F.col("call_date").alias("at"),
        F.lit(True).alias("is_call"),
        F.lit(False).alias("is_activity"),
        key(F.col("status")).alias("status_key"),
        *[nothing.alias(c) for c in TIME_COLUMNS],
    )
    activity_events = activity.select(
        "call_center",
        key(F.col("user")).alias("agent_key"),
        F.col("event_time").alias("at"),
        F.lit(False).alias("is_call"),
        F.lit(True).alias("is_activity"),
        key(F.col("status")).alias("status_key"),
        *TIME_COLUMNS,
    )
    events = prepare(call_events).unionByName(prepare(activity_events))
    codes = flags.select("call_center", F.col("status").alias("status_key"), "human_answered", "sale")
    return events.join(codes, ["call_center", "status_key"], "left")


def stat_aggregates(key: MatchKey = exact_key) -> list[F.Column]:
    """The aggregate expressions of :data:`STATS` over :func:`log_events` rows."""
    call, act = F.col("is_call"), F.col("is_activity")
    status = F.col("status_key")
    return [
        F.count_if(call).alias("total_calls"),
        F.count_if(call & F.coalesce(F.col("human_answered"), F.lit(False))).alias("human_answered_calls"),
        F.count_if(call & (status == key(F.lit(DROP_CODE)))).alias("drop_calls"),
        F.count_if(call & (status == key(F.lit(ADC_CODE)))).alias("adc_calls"),
        F.count_if(act).alias("activity_rows"),
        F.count_if(act & F.coalesce(F.col("sale"), F.lit(False))).alias("booked_calls"),
        F.count_if(act & (status == key(F.lit(ANSWERING_MACHINE_CODE)))).alias("answering_machine_calls"),
        F.count("wait_sec").alias("wait_values"),
        *[F.sum(c).alias(c) for c in TIME_COLUMNS],
    ]


def agent_day_stats(calls: DataFrame, activity: DataFrame, flags: DataFrame, key: MatchKey = exact_key) -> DataFrame:
    """Per ``(call_center, log_date, agent_key)``: the :data:`STATS` of day-stamped logs.

    Sums skip NULLs and are NULL when every value is NULL, so they add up
    across days exactly as over the raw rows.
    """
    events = log_events(calls, activity, flags, key).withColumn("log_date", F.to_date("at"))
    return events.groupBy("call_center", "log_date", "agent_key").agg(*stat_aggregates(key))


def _dialer_seconds() -> F.Column:
    return sum((F.col(c) for c in TIME_COLUMNS[1:]), F.col(TIME_COLUMNS[0]))


def assemble(stats: DataFrame, names: DataFrame) -> DataFrame:
    """Roster rows with all eight metrics from agent statistics.

    ``stats`` holds :data:`STATS` per ``call_center, [log_date,] agent_key``;
    only rows with activity reach the roster. ``names`` is
    :func:`dialmetrics.operators.agents.accounts`.
    """
    return score(stats.where(F.col("activity_rows") > 0).join(names, ["call_center", "agent_key"], "inner"))


def score(roster: DataFrame) -> DataFrame:
    """The eight metrics of roster rows that carry their agent's :data:`STATS` and number of ``accounts``."""
    return roster.select(
        "call_center",
        "agent_id",
        "full_name",
        *[F.col(c).cast("long").alias(c) for c in _COUNTS],
        F.coalesce(ratio_half_up(F.col("wait_sec"), F.col("wait_values")), F.lit(0.0)).alias("average_wait_sec"),
        *(["log_date"] if "log_date" in roster.columns else []),
        F.coalesce(
            ratio_half_up(F.col("accounts") * _dialer_seconds(), F.lit(3600)), F.lit(0.0)
        ).alias("total_dialer_time"),
        *(["days_active"] if "days_active" in roster.columns else []),
    )


def _windowed(tables: DialerTables, day: dt.date | str | None, days: int) -> tuple[DataFrame, DataFrame]:
    return day_window(tables.call_log, "call_date", day, days), day_window(tables.agent_log, "event_time", day, days)


def agent_scorecard(
    tables: DialerTables,
    day: dt.date | str | None,
    days: int = 1,
    key: MatchKey = exact_key,
) -> DataFrame:
    """Scorecard rows for ``days`` days from ``day``: one row per agent, name and day.

    Each log row counts on the day of its own time. ``day=None`` scores every
    day present in the logs. Columns are :data:`dialmetrics.schemas.SCORECARD`.
    """
    flags = status_flags(tables.system_statuses, tables.campaign_statuses, key)
    stats = agent_day_stats(*_windowed(tables, day, days), flags, key)
    return assemble(stats, accounts(tables.dialer_users, key)).select(*SCORECARD_COLUMNS)


def agent_scorecard_lenient(tables: DialerTables, day: dt.date | str | None, days: int = 1) -> DataFrame:
    """Scorecard under a case-insensitive collation that ignores trailing spaces.

    Logins and status codes (including ``DROP``, ``A`` and ``ADC``) match when
    they agree after dropping trailing spaces and folding case; tenants still
    match exactly. ``agent_id`` is the account's lowest stored spelling.
    """
    return agent_scorecard(tables, day, days, key=lenient_key)


def agent_range_summary(tables: DialerTables, day: dt.date | str, days: int) -> DataFrame:
    """One row per agent and name over a whole period, with ``days_active``.

    Daily statistics are rolled up per agent, so means and sums cover every
    row of the period (not a mean of daily means).
    """
    flags = status_flags(tables.system_statuses, tables.campaign_statuses)
    daily = agent_day_stats(*_windowed(tables, day, days), flags)
    period = daily.groupBy("call_center", "agent_key").agg(
        F.count_if(F.col("activity_rows") > 0).alias("days_active"),
        *[F.sum(c).alias(c) for c in STATS],
    )
    return assemble(period, accounts(tables.dialer_users)).select(
        *[c for c in SCORECARD_COLUMNS if c != "log_date"], "days_active"
    )


def zero_fill(df: DataFrame, metrics: list[str]) -> DataFrame:
    """Missing or NULL metrics become 0 (0.0 for measures); other columns are unchanged."""
    filled = {}
    for name in metrics:
        kind = dict(df.dtypes)[name]
        zero = F.lit(0.0) if kind in ("double", "float") else F.lit(0).cast(kind)
        filled[name] = F.coalesce(F.col(name), zero)
    return df.withColumns(filled)


def attach_metrics(roster: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left-join per-agent metric tables onto a roster, one at a time.

    ``roster`` has ``call_center, log_date, agent_id, full_name``; each metric
    table is keyed by ``call_center, log_date, agent_id`` (and ``full_name``
    when it has one), NULL names matching NULL names. This is the scorecard written metric by metric, as the
    standalone operators compute them: it scans the logs once per metric, so
    :func:`agent_scorecard` is the plan to run, and this one is the independent
    formulation it is tested against.
    """
    out = roster
    for metric in metrics:
        keys = [c for c in ("call_center", "log_date", "agent_id", "full_name") if c in metric.columns]
        renamed = metric.select(*[F.col(c).alias(f"_key_{c}") if c in keys else F.col(c) for c in metric.columns])
        same = None
        for c in keys:
            test = F.col(c).eqNullSafe(F.col(f"_key_{c}"))
            same = test if same is None else same & test
        out = out.join(renamed, same, "left").drop(*[f"_key_{c}" for c in keys])
    return out
