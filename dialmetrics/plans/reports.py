"""Reports built on the scorecard and on the raw logs.

Tenant summaries, rankings, coverage grids and reconciliations of raw log
counts against what the scorecard reports, plus distribution reports (status
mix, time use, distinct agents, wait percentiles) straight from the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialmetrics.functions.dates import as_date
from dialmetrics.functions.numbers import ratio_half_up, units_of
from dialmetrics.operators.agents import accounts
from dialmetrics.operators.metrics import ANSWERING_MACHINE_CODE, DROP_CODE, TIME_COLUMNS
from dialmetrics.operators.statuses import sale_statuses, status_flags
from dialmetrics.operators.windows import day_window
from dialmetrics.plans.scorecard import agent_day_stats
from dialmetrics.sources.tables import DialerTables

_COUNTS = (
    "total_calls", "human_answered_calls", "drop_calls", "booked_calls",
    "answering_machine_calls", "adc_calls",
)


def tenant_daily_totals(scorecard: DataFrame) -> DataFrame:
    """Per tenant and day: agents reported, summed counts and hours, mean of average waits.

    Sums and means use the rows' rounded values, added exactly as 1/10000 units.
    """
    return scorecard.groupBy("call_center", "log_date").agg(
        F.count(F.lit(1)).alias("agents"),
        *[F.sum(c).alias(c) for c in _COUNTS],
        (F.sum(units_of(F.col("total_dialer_time"))).cast("double") / F.lit(10000.0)).alias("dialer_hours"),
        ratio_half_up(F.sum(units_of(F.col("average_wait_sec"))), F.count(F.lit(1)) * F.lit(10000)).alias(
            "average_wait_sec"
        ),
    )


def top_agents_by_bookings(scorecard: DataFrame, k: int) -> DataFrame:
    """Per tenant, the ``k`` scorecard rows with most bookings, ranked 1..k.

    Ties go to more calls, then to the lower login and name (NULL last). The
    rank filter lets Spark cut each partition to ``k`` rows before the
    shuffle, so a large tenant never sends all its rows to one task.
    """
    order = Window.partitionBy("call_center").orderBy(
        F.col("booked_calls").desc(),
        F.col("total_calls").desc(),
        F.col("agent_id").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
    )
    ranked = scorecard.select(
        "call_center", F.row_number().over(order).alias("rank"), "agent_id", "full_name",
        "booked_calls", "total_calls",
    )
    return ranked.where(F.col("rank") <= F.lit(k))


def tenant_day_coverage(active: DataFrame, scorecard: DataFrame, day: dt.date | str, days: int) -> DataFrame:
    """Every active tenant and day of the range, with the scorecard's agents and calls.

    The grid is generated per tenant row from the date sequence, not by a join.
    """
    first = as_date(day)
    last = first + dt.timedelta(days=days - 1)
    grid = active.select("call_center").distinct().select(
        "call_center",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("log_date"),
    )
    per_day = scorecard.groupBy("call_center", "log_date").agg(
        F.count(F.lit(1)).alias("agents"), F.sum("total_calls").alias("calls")
    )
    joined = grid.join(per_day, ["call_center", "log_date"], "left")
    agents = F.coalesce(F.col("agents"), F.lit(0).cast("long"))
    return joined.select(
        "call_center", "log_date",
        agents.alias("agents"),
        F.coalesce(F.col("calls"), F.lit(0).cast("long")).alias("calls"),
        (agents > 0).alias("has_data"),
    )


def scorecard_reconciliation(tables: DialerTables) -> DataFrame:
    """Per tenant and day, over all days: raw log rows beside the rows the scorecard accounts for.

    ``scored_calls`` sums the scorecard's calls, so an agent with two names
    counts twice; ``scored_activity`` counts activity rows of logins on the
    roster. Both logs are aggregated once per agent-day, as for the scorecard.
    """
    flags = status_flags(tables.system_statuses, tables.campaign_statuses)
    stats = agent_day_stats(
        day_window(tables.call_log, "call_date", None), day_window(tables.agent_log, "event_time", None), flags
    )
    names = (
        accounts(tables.dialer_users)
        .groupBy("call_center", "agent_key")
        .agg(F.count(F.lit(1)).alias("names"))
    )
    both = stats.join(names, ["call_center", "agent_key"], "left")
    zero = F.lit(0).cast("long")
    rostered = F.col("names").isNotNull() & (F.col("activity_rows") > 0)
    return both.groupBy("call_center", "log_date").agg(
        F.sum("total_calls").cast("long").alias("raw_calls"),
        F.sum(F.when(rostered, F.col("total_calls") * F.col("names")).otherwise(zero)).alias("scored_calls"),
        F.sum("activity_rows").cast("long").alias("raw_activity"),
        F.sum(F.when(rostered, F.col("activity_rows")).otherwise(zero)).alias("scored_activity"),
    )


def calls_without_activity(tables: DialerTables, day: dt.date | str) -> DataFrame:
    """Calls of a day whose login is not on that day's roster, with the reason.

    ``no_activity`` when the login has no activity that day (always for a NULL
    login), else ``no_account``.
    """
    calls = (
        day_window(tables.call_log, "call_date", day)
        .groupBy("call_center", "log_date", "user")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    logins = accounts(tables.dialer_users).select("call_center", F.col("agent_key").alias("user")).distinct()
    seen = (
        day_window(tables.agent_log, "event_time", day)
        .select("call_center", "log_date", "user")
        .distinct()
        .withColumn("seen", F.lit(True))
        .join(logins.withColumn("has_account", F.lit(True)), ["call_center", "user"], "left")
    )
    joined = calls.join(seen, ["call_center", "log_date", "user"], "left")
    on_roster = F.coalesce(F.col("seen") & F.col("has_account"), F.lit(False))
    return joined.where(~on_roster).select(
        "call_center", "log_date", F.col("user").alias("agent_id"), "calls",
        F.when(F.col("seen").isNull(), F.lit("no_activity")).otherwise(F.lit("no_account")).alias("reason"),
    )


def call_status_mix(call_log: DataFrame) -> DataFrame:
    """Calls per tenant, day and exact status (NULL its own group), distinct agents and share of the day."""
    per_status = (
        day_window(call_log, "call_date", None)
        .groupBy("call_center", "log_date", "status")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("user").alias("agents"))
    )
    day_total = Window.partitionBy("call_center", "log_date")
    return per_status.withColumn("share", F.col("calls").cast("double") / F.sum("calls").over(day_total).cast("double"))


def dialer_time_components(agent_log: DataFrame) -> DataFrame:
    """The five time sums per tenant, day and login, with hours (NULL sums added as 0)."""
    sums = (
        day_window(agent_log, "event_time", None)
        .groupBy("call_center", "log_date", "user")
        .agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in TIME_COLUMNS])
    )
    seconds = sum((F.coalesce(F.col(c), F.lit(0)) for c in TIME_COLUMNS), F.lit(0).cast("long"))
    return sums.select(
        "call_center", "log_date", F.col("user").alias("agent_id"), "rows", *TIME_COLUMNS,
        ratio_half_up(seconds, F.lit(3600)).alias("dialer_hours"),
    )


def approx_active_agents(call_log: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct logins and leads per tenant and day (HyperLogLog++), exact row count.

    At the default 2% relative standard deviation, an estimate is within 5%
    of the exact count about 99% of the time and practically never 10% off;
    the sketches merge across tasks, so a hot tenant-day is never gathered.
    """
    return (
        day_window(call_log, "call_date", None)
        .groupBy("call_center", "log_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("user", relative_error).alias("agents"),
            F.approx_count_distinct("lead_id", relative_error).alias("leads"),
        )
    )


def wait_sec_quantiles(agent_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ``wait_sec`` per tenant and day.

    Each percentile is a value present in the data whose rank is within
    ``n / accuracy`` of the exact one; the sketch merges across tasks, so no
    group's values are ever gathered in one place.
    """
    waits = day_window(agent_log, "event_time", None).where(F.col("wait_sec").isNotNull())
    q = F.percentile_approx("wait_sec", [0.5, 0.9, 0.99], accuracy)
    agg = waits.groupBy("call_center", "log_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "call_center", "log_date", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def agent_week_trend(scorecard: DataFrame) -> DataFrame:
    """Weekly totals per agent and name, with the change from the agent's previous week.

    Weeks start on Monday. Counts and hours are summed over the week's daily
    rows (hours exactly, in 1/10000 units); ``*_change`` compares with the
    previous week that has rows, NULL for the first. The window runs per agent
    over its weeks, a few dozen rows a year.
    """
    week = F.date_trunc("week", F.col("log_date")).cast("date")
    weekly = scorecard.groupBy("call_center", "agent_id", "full_name", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("total_calls").alias("total_calls"),
        F.sum("booked_calls").alias("booked_calls"),
        F.sum(units_of(F.col("total_dialer_time"))).alias("dialer_units"),
    )
    prior = Window.partitionBy("call_center", "agent_id", "full_name").orderBy("week_start")
    return weekly.select(
        "call_center", "agent_id", "full_name", "week_start", "days", "total_calls", "booked_calls",
        (F.col("dialer_units").cast("double") / F.lit(10000.0)).alias("dialer_hours"),
        (F.col("total_calls") - F.lag("total_calls").over(prior)).alias("total_calls_change"),
        (F.col("booked_calls") - F.lag("booked_calls").over(prior)).alias("booked_calls_change"),
        ((F.col("dialer_units") - F.lag("dialer_units").over(prior)).cast("double") / F.lit(10000.0)).alias(
            "dialer_hours_change"
        ),
    )


def campaign_daily_mix(tables: DialerTables) -> DataFrame:
    """Per tenant, day and campaign (NULL its own group), over all days: the scorecard's counts.

    Calls, human-answered and dropped calls come from the call log; activity
    rows, bookings and answering-machine outcomes from the activity log, with
    the same code rules as the scorecard. Both logs are unioned and
    aggregated once; no account lookup is made.
    """
    flags = status_flags(tables.system_statuses, tables.campaign_statuses)
    calls = day_window(tables.call_log, "call_date", None).select(
        "call_center", "log_date", "campaign_id", "status", F.lit(True).alias("is_call")
    )
    activity = day_window(tables.agent_log, "event_time", None).select(
        "call_center", "log_date", "campaign_id", "status", F.lit(False).alias("is_call")
    )
    events = calls.unionByName(activity).join(
        flags.select("call_center", "status", "human_answered", "sale"), ["call_center", "status"], "left"
    )
    call, act = F.col("is_call"), ~F.col("is_call")
    return events.groupBy("call_center", "log_date", "campaign_id").agg(
        F.count_if(call).alias("calls"),
        F.count_if(call & F.coalesce(F.col("human_answered"), F.lit(False))).alias("human_answered_calls"),
        F.count_if(call & (F.col("status") == F.lit(DROP_CODE))).alias("drop_calls"),
        F.count_if(act).alias("activity_rows"),
        F.count_if(act & F.coalesce(F.col("sale"), F.lit(False))).alias("booked_calls"),
        F.count_if(act & (F.col("status") == F.lit(ANSWERING_MACHINE_CODE))).alias("answering_machine_calls"),
    )


def hourly_call_volume(call_log: DataFrame) -> DataFrame:
    """Calls and dropped calls per tenant and wall-clock hour, over all days.

    The batch counterpart of the streaming hourly volume, with the same
    columns, for rebuilding a live dashboard from the full log.
    """
    ts = F.col("call_date")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    per_hour = (
        call_log.where(ts.isNotNull())
        .groupBy("call_center", hour.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("status") == F.lit(DROP_CODE)).alias("drops"),
        )
    )
    return per_hour.select(
        "call_center", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "calls", "drops",
    )


def fair_agent_comparison(
    agent_log: DataFrame, system_statuses: DataFrame, campaign_statuses: DataFrame, day: dt.date | str, days: int
) -> DataFrame:
    """Per agent, bookings made beside those that the agent's campaigns and hours of day would lead to expect.

    An outcome is an activity row with a user and a status; repeated rows are
    one. All agents of a tenant together set the booking rate of a campaign
    and hour. The rows are counted per agent, campaign and hour first.
    """
    sales = sale_statuses(system_statuses, campaign_statuses).withColumn("sale", F.lit(True))
    rows = day_window(agent_log, "event_time", day, days).where(F.col("user").isNotNull() & F.col("status").isNotNull())
    group = ["call_center", "campaign_id", "hour"]
    outcomes = rows.select(
        "call_center", "agent_log_id", "user", "campaign_id", F.hour("event_time").alias("hour"), "status"
    ).distinct()
    counts = outcomes.join(sales, ["call_center", "status"], "left").groupBy(*group, "user").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("sale", F.lit(False))).alias("booked")
    )
    everyone = Window.partitionBy(*group)
    rated = counts.withColumn("rate", F.sum("booked").over(everyone) / F.sum("n").over(everyone))
    agents = rated.groupBy("call_center", F.col("user").alias("agent_id")).agg(
        F.sum("n").alias("outcomes"), F.sum("booked").alias("booked_calls"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_bookings"),
    )
    index = F.when(F.col("expected_bookings") > 0, F.col("booked_calls") / F.col("expected_bookings"))
    return agents.withColumn("booking_index", index)
