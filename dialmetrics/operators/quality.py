"""Data-quality checks on the logs and lookups.

They explain the gaps between raw logs and the scorecard: codes no lookup
defines, logins without an account, repeated rows and repeated accounts.
Every check aggregates before it joins, so a hot tenant or agent reaches each
exchange as partial aggregates rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.operators.key_filter import with_possible_match
from dialmetrics.operators.metrics import TIME_COLUMNS
from dialmetrics.operators.windows import day_window


def defined_codes(system_statuses: DataFrame, campaign_statuses: DataFrame) -> DataFrame:
    """Distinct ``(call_center, status)`` defined by either lookup of a tenant."""
    return (
        system_statuses.select("call_center", "status")
        .unionByName(campaign_statuses.select("call_center", "status"))
        .distinct()
    )


def unmapped_status_codes(
    call_log: DataFrame, agent_log: DataFrame, system_statuses: DataFrame, campaign_statuses: DataFrame
) -> DataFrame:
    """Non-NULL codes used in a log that no lookup of the tenant defines, with row counts."""
    def used(log: DataFrame, source: str) -> DataFrame:
        return (
            log.where(F.col("status").isNotNull())
            .groupBy("call_center", "status")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("call_center", F.lit(source).alias("source"), "status", "rows")
        )

    both = used(call_log, "call_log").unionByName(used(agent_log, "agent_log"))
    return both.join(defined_codes(system_statuses, campaign_statuses), ["call_center", "status"], "left_anti").select(
        "call_center", "source", "status", "rows"
    )


def duplicate_rows(log: DataFrame, ts_col: str, source: str) -> DataFrame:
    """Groups of fully equal rows (NULL equal to NULL) per tenant and day of one log.

    Rows are counted by a hash first; only those whose hash may occur twice are
    compared in full, so most rows never leave their scan at full width.
    """
    hashed = log.withColumn("_hash", F.xxhash64(*log.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    candidates = with_possible_match(hashed, repeated, ["_hash"], "_repeated").where("_repeated")
    copies = candidates.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return copies.groupBy("call_center", F.to_date(ts_col).alias("log_date")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("copies") - 1).alias("extra_rows"),
    ).select(F.lit(source).alias("source"), "call_center", "log_date", "groups", "extra_rows")


def duplicate_log_rows(call_log: DataFrame, agent_log: DataFrame) -> DataFrame:
    """Fully repeated rows in both logs: ``source, call_center, log_date, groups, extra_rows``."""
    return duplicate_rows(call_log, "call_date", "call_log").unionByName(
        duplicate_rows(agent_log, "event_time", "agent_log")
    )


def duplicate_agent_names(dialer_users: DataFrame) -> DataFrame:
    """Logins with two or more account rows, with their distinct non-NULL names, sorted."""
    return (
        dialer_users.groupBy("call_center", "user")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.array_sort(F.collect_set("full_name")).alias("names"),
        )
        .where(F.col("accounts") >= 2)
    )


def unknown_agent_activity(agent_log: DataFrame, dialer_users: DataFrame) -> DataFrame:
    """Activity per tenant, day and login whose login has no account in the tenant.

    ``seconds`` adds the five time columns with NULL as 0. A NULL login
    matches no account and forms its own row.
    """
    seconds = sum((F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in TIME_COLUMNS), F.lit(0))
    per_login = day_window(agent_log, "event_time", None).groupBy("call_center", "log_date", "user").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(seconds).alias("seconds")
    )
    known = dialer_users.select("call_center", "user").distinct()
    return per_login.join(known, ["call_center", "user"], "left_anti").select(
        "call_center", "log_date", "user", "rows", "seconds"
    )


#: Quarantine reasons for activity rows that can never be scored, in test order.
QUARANTINE_REASONS = (
    ("no_tenant", lambda: F.col("call_center") == F.lit("")),
    ("no_time", lambda: F.col("event_time").isNull()),
    ("no_agent", lambda: F.col("user").isNull()),
)


def quarantine_reason(reasons=QUARANTINE_REASONS) -> F.Column:
    """The first reason that applies to a row, or NULL when the row passes."""
    expr = None
    for name, test in reasons:
        expr = F.when(test(), F.lit(name)) if expr is None else expr.when(test(), F.lit(name))
    return expr


def split_quarantine(agent_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, quarantined)``: each row goes to exactly one side, repeats kept.

    Quarantined rows carry a ``reason`` column; passed rows are unchanged.
    """
    reason = quarantine_reason()
    quarantined = agent_log.withColumn("reason", reason).where(F.col("reason").isNotNull())
    passed = agent_log.where(reason.isNull())
    return passed, quarantined


def status_code_conflicts(system_statuses: DataFrame, campaign_statuses: DataFrame) -> DataFrame:
    """Codes whose sale or human-answered flag disagrees between the rows that define them.

    Per tenant and exact code, over the system row and every campaign row:
    how many set each flag to ``'Y'`` and how many do not. Only codes with
    both kinds for some flag are returned; the scorecard treats any ``'Y'``
    as set, so these are the codes whose meaning depends on one campaign.
    """
    rows = system_statuses.select(
        "call_center", "status", "human_answered", "sale", F.lit(True).alias("system_row")
    ).unionByName(
        campaign_statuses.select(
            "call_center", "status", "human_answered", "sale", F.lit(False).alias("system_row")
        )
    )
    def is_y(c: str) -> F.Column:
        return F.coalesce(F.col(c) == F.lit("Y"), F.lit(False))

    per_code = rows.groupBy("call_center", "status").agg(
        F.count_if(is_y("sale")).alias("sale_set"),
        F.count_if(~is_y("sale")).alias("sale_unset"),
        F.count_if(is_y("human_answered")).alias("human_answered_set"),
        F.count_if(~is_y("human_answered")).alias("human_answered_unset"),
        F.count_if(F.col("system_row")).alias("system_rows"),
        F.count_if(~F.col("system_row")).alias("campaign_rows"),
    )
    conflict = ((F.col("sale_set") > 0) & (F.col("sale_unset") > 0)) | (
        (F.col("human_answered_set") > 0) & (F.col("human_answered_unset") > 0)
    )
    return per_code.where(conflict)


def login_case_variants(
    call_log: DataFrame, agent_log: DataFrame, dialer_users: DataFrame
) -> DataFrame:
    """Log logins with no exact account that match one ignoring case and trailing spaces.

    Per tenant, log and login as written: the matching account login(s) and
    the number of log rows. These rows are dropped by the exact scorecard and
    kept by the lenient one.
    """
    def used(log: DataFrame, source: str) -> DataFrame:
        return (
            log.where(F.col("user").isNotNull())
            .groupBy("call_center", "user")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("source", F.lit(source))
        )

    logins = used(call_log, "call_log").unionByName(used(agent_log, "agent_log"))
    exact = dialer_users.select("call_center", "user").distinct()
    unknown = logins.join(exact, ["call_center", "user"], "left_anti")
    folded = dialer_users.select(
        "call_center", F.col("user").alias("account_user"), F.lower(F.rtrim(F.col("user"))).alias("fold")
    ).distinct()
    matched = unknown.withColumn("fold", F.lower(F.rtrim(F.col("user")))).join(folded, ["call_center", "fold"], "inner")
    return matched.groupBy("call_center", "source", "user", "rows").agg(
        F.array_sort(F.collect_set("account_user")).alias("account_users")
    ).select("call_center", "source", "user", "account_users", "rows")
