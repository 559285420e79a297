"""Status lookups: which disposition codes count as answered or as a sale.

Each tenant defines system statuses and, per campaign, campaign statuses. A
call is human-answered when its code is flagged in the system statuses (the
campaign flags are not consulted); an activity row is a booking when its code
is a sale in the system statuses or in any campaign of the tenant. Codes never
apply across tenants, so every lookup is keyed by ``(call_center, status)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.text import MatchKey, exact_key

#: Flag columns of the status lookups, set when exactly ``'Y'``.
FLAGS = ("human_answered", "sale")


def _is_set(flag: str) -> F.Column:
    return F.coalesce(F.col(flag) == F.lit("Y"), F.lit(False))


def flagged_statuses(system_statuses: DataFrame, flag: str) -> DataFrame:
    """Distinct ``(call_center, status)`` of system statuses whose ``flag`` is ``'Y'``."""
    if flag not in FLAGS:
        raise ValueError(f"flag must be one of {FLAGS}, got {flag!r}")
    return system_statuses.where(_is_set(flag)).select("call_center", "status").distinct()


def sale_statuses(system_statuses: DataFrame, campaign_statuses: DataFrame) -> DataFrame:
    """Distinct ``(call_center, status)`` that are a sale in either lookup.

    ``union`` keeps duplicates, so the distinct is what makes a code listed in
    both tables, or in several campaigns, appear once.
    """
    system = system_statuses.where(_is_set("sale")).select("call_center", "status")
    campaign = campaign_statuses.where(_is_set("sale")).select("call_center", "status")
    return system.unionByName(campaign).distinct()


def status_flags(
    system_statuses: DataFrame, campaign_statuses: DataFrame, key: MatchKey = exact_key
) -> DataFrame:
    """One row per tenant and code with the flags the scorecard applies.

    Columns ``call_center, status, human_answered, sale, in_system``: human
    answered from the system statuses only, sale from either table. With a
    lenient ``key`` the codes are grouped by their key and ``status`` holds it.
    The result has at most one row per code, so joining it to a log never
    multiplies log rows.
    """
    system = system_statuses.select(
        "call_center",
        key(F.col("status")).alias("status"),
        _is_set("human_answered").alias("human_answered"),
        _is_set("sale").alias("sale"),
        F.lit(True).alias("in_system"),
    )
    campaign = campaign_statuses.select(
        "call_center",
        key(F.col("status")).alias("status"),
        F.lit(False).alias("human_answered"),
        _is_set("sale").alias("sale"),
        F.lit(False).alias("in_system"),
    )
    return (
        system.unionByName(campaign)
        .where(F.col("status").isNotNull())
        .groupBy("call_center", "status")
        .agg(
            F.bool_or("human_answered").alias("human_answered"),
            F.bool_or("sale").alias("sale"),
            F.bool_or("in_system").alias("in_system"),
        )
    )


def status_semi_join(log: DataFrame, codes: DataFrame, status_col: str = "status") -> DataFrame:
    """Log rows whose ``(call_center, status)`` is in ``codes``, each kept once.

    A left semi join: a code listed many times still keeps a row only once,
    and a NULL status matches nothing.
    """
    codes = codes.select("call_center", F.col("status").alias(status_col)).distinct()
    return log.join(codes, ["call_center", status_col], "left_semi").select(*log.columns)


def human_answered_codes(system_statuses: DataFrame) -> DataFrame:
    """The codes that count as answered by a person, per tenant."""
    return flagged_statuses(system_statuses, "human_answered")
