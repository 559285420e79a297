"""The scorecard's metrics, one operator each.

Every operator takes a day-stamped log (see
:func:`dialmetrics.operators.windows.day_window`) and groups it by tenant,
day and login. A NULL login forms its own group here; only the roster drops
it. The fused scorecard in :mod:`dialmetrics.plans.scorecard` computes all of
them in one pass per log; these standalone forms serve reports and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.numbers import ratio_half_up
from dialmetrics.operators.agents import accounts
from dialmetrics.operators.statuses import human_answered_codes, sale_statuses, status_semi_join

#: Disposition codes the scorecard counts by name.
DROP_CODE = "DROP"
ANSWERING_MACHINE_CODE = "A"
ADC_CODE = "ADC"

#: The five time components of dialer time, in seconds.
TIME_COLUMNS = ("talk_sec", "wait_sec", "pause_sec", "dispo_sec", "dead_sec")

_AGENT_DAY = ["call_center", "log_date", "user"]


def _per_agent(df: DataFrame, *aggs) -> DataFrame:
    return df.groupBy(*_AGENT_DAY).agg(*aggs).withColumnRenamed("user", "agent_id")


def total_calls(calls: DataFrame) -> DataFrame:
    """Calls per agent and day, every status counted, NULL included."""
    return _per_agent(calls, F.count(F.lit(1)).alias("total_calls"))


def human_answered_calls(calls: DataFrame, system_statuses: DataFrame) -> DataFrame:
    """Calls per agent and day whose code the tenant's system statuses flag as human-answered."""
    answered = status_semi_join(calls, human_answered_codes(system_statuses))
    return _per_agent(answered, F.count(F.lit(1)).alias("human_answered_calls"))


def drop_calls(calls: DataFrame) -> DataFrame:
    """Calls per agent and day with status ``DROP`` exactly."""
    dropped = calls.where(F.col("status") == F.lit(DROP_CODE))
    return _per_agent(dropped, F.count(F.lit(1)).alias("drop_calls"))


def booked_calls(activity: DataFrame, system_statuses: DataFrame, campaign_statuses: DataFrame) -> DataFrame:
    """Activity rows per agent and day whose code is a sale in either lookup of the tenant."""
    booked = status_semi_join(activity, sale_statuses(system_statuses, campaign_statuses))
    return _per_agent(booked, F.count(F.lit(1)).alias("booked_calls"))


def answering_machine_calls(activity: DataFrame) -> DataFrame:
    """Activity rows per agent and day with status ``A`` exactly."""
    machine = activity.where(F.col("status") == F.lit(ANSWERING_MACHINE_CODE))
    return _per_agent(machine, F.count(F.lit(1)).alias("answering_machine_calls"))


def adc_calls(calls: DataFrame) -> DataFrame:
    """Calls per agent and day with status ``ADC``; 0 for agents with calls but none."""
    return _per_agent(calls, F.count_if(F.col("status") == F.lit(ADC_CODE)).alias("adc_calls"))


def average_wait_sec(activity: DataFrame) -> DataFrame:
    """Mean non-NULL ``wait_sec`` per agent and day, half-up to 4 places; NULL when all are NULL."""
    agg = _per_agent(
        activity, F.sum("wait_sec").alias("wait_total"), F.count("wait_sec").alias("wait_values")
    )
    return agg.select(
        "call_center", "log_date", "agent_id",
        ratio_half_up(F.col("wait_total"), F.col("wait_values")).alias("average_wait_sec"),
    )


def total_dialer_time(activity: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Hours on the dialer per roster entry and day.

    The five time columns are summed separately (NULLs skipped) and added, so
    a column that is NULL on all of an agent's rows makes the result NULL. The
    total is multiplied by the login's number of account rows, as a join of
    raw activity to the accounts would, and every name gets the same value.
    """
    sums = activity.groupBy(*_AGENT_DAY).agg(*[F.sum(c).alias(c) for c in TIME_COLUMNS])
    seconds = sum((F.col(c) for c in TIME_COLUMNS[1:]), F.col(TIME_COLUMNS[0]))
    names = accounts(dialer_users)
    joined = sums.withColumnRenamed("user", "agent_key").join(names, ["call_center", "agent_key"], "inner")
    return joined.select(
        "call_center", "log_date", "agent_id", "full_name",
        ratio_half_up(F.col("accounts") * seconds, F.lit(3600)).alias("total_dialer_time"),
    )
