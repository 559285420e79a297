"""Working time and expected load: shifts for payroll, hourly calls for the rota."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmetrics.functions.dates import as_date, hour_start, ntz
from dialmetrics.operators.metrics import TIME_COLUMNS

#: Weeks of the call log that a forecast looks back on.
LOOKBACK_WEEKS = 8


def _join_spans(spans: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Merge spans of the same keys that overlap or lie at most ``gap`` apart."""
    earlier = Window.partitionBy(*keys).orderBy("shift_start", "shift_end")
    so_far = F.max("shift_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("shift_start") > so_far + F.lit(gap), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn(
        "shift", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "shift").agg(
        F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"),
        *[F.sum(c).alias(c) for c in ("activity_rows", "pause_sec", "talk_sec")],
    ).drop("shift")


def agent_shifts(agent_log: DataFrame, gap: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """One row per working shift: activity of a login without a pause longer than ``gap``.

    A row lasts as long as its five times together; missing and negative times
    count as 0 and repeated rows once. Rows are merged within each day first
    and the few spans of a day then across midnight, so no task sorts an
    agent's whole past row by row.
    """
    seconds = {c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("long") for c in TIME_COLUMNS}
    length = F.make_dt_interval(secs=sum(seconds.values(), F.lit(0)).cast("decimal(18,6)"))
    rows = (
        agent_log.where(F.col("user").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("day", F.to_date("event_time"))
        .repartition("call_center", "user", "day")
        .distinct()
    )
    spans = rows.select(
        "call_center", F.col("user").alias("agent_id"), "day", F.col("event_time").alias("shift_start"),
        (F.col("event_time") + length).alias("shift_end"), F.lit(1).cast("long").alias("activity_rows"),
        seconds["pause_sec"].alias("pause_sec"), seconds["talk_sec"].alias("talk_sec"),
    )
    agent = ["call_center", "agent_id"]
    return _join_spans(_join_spans(spans, [*agent, "day"], gap).drop("day"), agent, gap)


def peak_concurrent_agents(agent_log: DataFrame) -> DataFrame:
    """Per tenant and clock hour, the most agents at work at one moment, and the first such moment.

    An agent is at work from a row's time until its five times together have
    passed, the end excluded. Each agent's rows are merged to spells first and
    these are cut at full hours, so every hour is counted on its own.
    """
    spells = agent_shifts(agent_log, dt.timedelta(0)).where(F.col("shift_end") > F.col("shift_start"))
    last = F.col("shift_end") - F.expr("INTERVAL '0.000001' SECOND")
    hours = F.datediff(F.to_date(last), F.to_date("shift_start")) * 24 + F.hour(last) - F.hour("shift_start")
    pieces = spells.select("call_center", "shift_start", "shift_end", F.explode(F.sequence(F.lit(0), hours)).alias("n"))
    pieces = pieces.withColumn("window_start", hour_start(F.col("shift_start")) + F.make_dt_interval(hours=F.col("n")))
    changes = F.array(
        F.struct(F.greatest("shift_start", "window_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("shift_end").alias("at"), F.lit(-1).alias("change")),
    )
    hour = ["call_center", "window_start"]
    moments = pieces.select(*hour, F.inline(changes)).where(
        F.col("at") < F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    ).groupBy(*hour, "at").agg(F.sum("change").alias("change"))
    at_work = moments.withColumn("agents", F.sum("change").over(Window.partitionBy(*hour).orderBy("at")))
    return at_work.groupBy(*hour).agg(
        F.max("agents").alias("peak_agents"), F.min_by("at", F.struct(-F.col("agents"), "at")).alias("peak_at")
    )


def call_volume_forecast(call_log: DataFrame, day: dt.date | str, weeks: int = LOOKBACK_WEEKS) -> DataFrame:
    """Expected calls per tenant for each of the 168 hours from ``day``, from earlier calls only.

    The forecast is the tenant's mean for the same hour of the week. It counts
    the times that hour came since the tenant's first call, but at most the
    last ``weeks``. Every tenant with a call before ``day`` has all hours;
    quiet ones expect 0.
    """
    first = as_date(day)
    at = F.col("call_date")
    days_back = F.datediff(F.lit(first), F.to_date(at))
    hour = F.pmod(-days_back, F.lit(7)) * 24 + F.hour(at)
    hours_back = days_back * 24 - F.hour(at)  # from the start of the call's hour
    counts = call_log.where(at < ntz(first)).groupBy("call_center", hour.alias("hour")).agg(
        F.count_if(days_back <= 7 * weeks).alias("calls"), F.max(hours_back).alias("hours_back")
    )
    tenants = counts.groupBy("call_center").agg(
        F.max("hours_back").alias("hours_back"), F.map_from_entries(F.collect_list(F.struct("hour", "calls"))).alias("calls"),
    )
    hours = tenants.select("call_center", "hours_back", "calls", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("hour"))
    times = F.least(F.floor((F.col("hours_back") + F.col("hour")) / 168), F.lit(weeks))
    return hours.select(
        "call_center",
        (ntz(first) + F.make_dt_interval(hours=F.col("hour"))).alias("window_start"),
        (F.coalesce(F.try_element_at("calls", F.col("hour")), F.lit(0)) / F.greatest(times, F.lit(1))).alias("expected_calls"),
    )
