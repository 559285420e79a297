"""Agent accounts over time, and scorecards with the names of each day.

The accounts table only knows today's names. The change log tells who held a
login on any past day, so a scorecard rebuilt later still names the agent who
did the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmetrics.operators.statuses import status_flags
from dialmetrics.operators.windows import day_window
from dialmetrics.plans.scorecard import agent_day_stats, score
from dialmetrics.schemas import SCORECARD_COLUMNS
from dialmetrics.sources.tables import DialerTables

_VALUES = ("full_name", "user_group", "active")


def account_history(changes: DataFrame) -> DataFrame:
    """One row per version of an account, valid from ``valid_from`` until before ``valid_to``.

    Of several changes of a login at the same moment the last recorded one
    counts. Changes that alter nothing start no version; after a deletion the
    login has no account until its next change. The version in force has no
    ``valid_to``.
    """
    login = ["call_center", "user"]
    deleted = F.coalesce(F.col("action") == "DELETE", F.lit(False))
    account = F.struct(deleted.alias("deleted"), *[F.when(~deleted, F.col(c)).alias(c) for c in _VALUES])
    moments = (
        changes.where(F.col("user").isNotNull() & F.col("changed_at").isNotNull())
        .groupBy(*login, "changed_at")
        .agg(F.max_by(account, "change_id").alias("account"))
    )
    in_time = Window.partitionBy(*login).orderBy("changed_at")
    turns = moments.withColumn("before", F.lag("account").over(in_time)).where(~F.col("account").eqNullSafe(F.col("before")))
    versions = turns.withColumn("valid_to", F.lead("changed_at").over(in_time)).where(~F.col("account.deleted"))
    return versions.select(
        "call_center", F.col("user").alias("agent_id"), F.col("changed_at").alias("valid_from"), "valid_to",
        *[F.col("account")[c].alias(c) for c in _VALUES],
    )


def write_account_history(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Store the account history as a new table at ``path``; returns the stored rows."""
    history = account_history(changes)
    history.write.mode("errorifexists").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def scorecard_dated_names(tables: DialerTables, history: DataFrame, day: dt.date | str, days: int = 1) -> DataFrame:
    """Scorecard rows with the account each login had at the end of the day.

    ``history`` holds :func:`account_history` rows. A login has one account at
    a time, so an agent has one row per day; logins without an account at the
    day's end have none.
    """
    stats = agent_day_stats(
        day_window(tables.call_log, "call_date", day, days),
        day_window(tables.agent_log, "event_time", day, days),
        status_flags(tables.system_statuses, tables.campaign_statuses),
    ).where(F.col("activity_rows") > 0)
    names = history.select(
        "call_center", F.col("agent_id").alias("agent_key"), "agent_id", "full_name", "valid_from", "valid_to",
        F.lit(1).alias("accounts"),
    )
    day_end = F.date_add("log_date", 1).cast("timestamp_ntz")
    in_force = (F.col("valid_from") < day_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day_end))
    return score(stats.join(names, ["call_center", "agent_key"]).where(in_force)).select(*SCORECARD_COLUMNS)
