"""Agent accounts, the agent names joined to activity, and the daily roster.

The roster decides which rows a scorecard has: an agent appears on a day when
it has activity that day *and* an account, once per distinct name of that
account. Agents with calls but no activity, or with activity but no account,
are absent, and a NULL login matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.text import MatchKey, exact_key

_ACTIVITY_COLUMNS = [
    "call_center", "agent_log_id", "agent_id", "server_ip", "event_time", "lead_id",
    "campaign_id", "pause_sec", "wait_sec", "talk_sec", "dispo_sec", "dead_sec",
    "status", "sub_status", "user_group",
]


def accounts(dialer_users: DataFrame, key: MatchKey = exact_key) -> DataFrame:
    """One row per tenant, login key and distinct name, with the account multiplicity.

    Columns ``call_center, agent_key, agent_id, full_name, accounts``:
    ``agent_id`` is the lowest stored spelling of the login within its key
    class (the login itself under exact matching) and ``accounts`` counts every
    account row of the login, all names and exact repeats included. A NULL
    name is kept as a value. One aggregation per login does it all: a login
    has a handful of account rows, so its set of names stays small.
    """
    per_login = (
        dialer_users.where(F.col("user").isNotNull())
        .groupBy("call_center", key(F.col("user")).alias("agent_key"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.min("user").alias("agent_id"),
            F.collect_set(F.struct("full_name")).alias("names"),
        )
    )
    return per_login.select(
        "call_center", "agent_key", "agent_id", F.explode("names").alias("name"), "accounts"
    ).select("call_center", "agent_key", "agent_id", F.col("name.full_name").alias("full_name"), "accounts")


def join_agent_names(activity: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Activity rows with the agent's full name; ``user`` becomes ``agent_id``.

    Each row pairs with every account row of the same tenant and login, so an
    account listed k times yields k rows. Activity of unknown logins is dropped.
    """
    names = dialer_users.select("call_center", "user", "full_name")
    joined = activity.join(names, ["call_center", "user"], "inner")
    return joined.withColumnRenamed("user", "agent_id").select(*_ACTIVITY_COLUMNS, "full_name")


def agent_roster(activity: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Distinct ``(call_center, log_date, agent_id, full_name)`` of stamped activity with an account.

    The activity is reduced to distinct agent-days before the join, so the
    join sees one row per agent and day however busy the agent was.
    """
    active = activity.select("call_center", "log_date", F.col("user").alias("agent_key")).distinct()
    names = accounts(dialer_users).select("call_center", "agent_key", "agent_id", "full_name")
    return active.join(names, ["call_center", "agent_key"], "inner").select(
        "call_center", "log_date", "agent_id", "full_name"
    )
