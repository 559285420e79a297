"""Rules that protect the people called: dialling limits, opt-outs and the erasure of personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialmetrics.operators.key_filter import with_possible_match
from dialmetrics.operators.metrics import DROP_CODE
from dialmetrics.operators.statuses import human_answered_codes
from dialmetrics.operators.windows import day_window

#: Disposition of a call whose person asked not to be called again.
OPT_OUT_CODE = "DNC"
#: Log columns that identify a person called.
PERSONAL_COLUMNS = ("phone_number", "lead_id", "comments")


def drop_rate_compliance(call_log: DataFrame, system_statuses: DataFrame, days: int = 7, limit: float = 0.03) -> DataFrame:
    """Per campaign and day with calls, the share of dropped among answered calls of the last ``days`` days.

    Calls are counted by campaign, day and status first; only these counts
    meet the status lookup and the moving window.
    """
    campaign = ["call_center", "campaign_id"]
    codes = human_answered_codes(system_statuses).withColumn("human", F.lit(True))
    counts = day_window(call_log, "call_date", None).groupBy(*campaign, "log_date", "status").agg(F.count(F.lit(1)).alias("n"))
    daily = counts.join(codes, ["call_center", "status"], "left").groupBy(*campaign, "log_date").agg(
        F.sum(F.when(F.col("status") == DROP_CODE, F.col("n")).otherwise(0)).alias("drops"),
        F.sum(F.when(F.col("human"), F.col("n")).otherwise(0)).alias("humans"),
    )
    recent = Window.partitionBy(*campaign).orderBy(F.unix_date("log_date")).rangeBetween(1 - days, 0)
    summed = daily.select(
        *campaign, "log_date",
        F.sum("drops").over(recent).alias("drop_calls"), F.sum("humans").over(recent).alias("human_answered_calls"),
    )
    answered = F.col("drop_calls") + F.col("human_answered_calls")
    rated = summed.withColumn("drop_rate", F.when(answered > 0, F.col("drop_calls") / answered))
    return rated.withColumn("over_limit", F.coalesce(F.col("drop_rate") > limit, F.lit(False)))


def repeat_dial_breaches(call_log: DataFrame, cap: int) -> DataFrame:
    """Numbers that a tenant called more than ``cap`` times within seven days (168 hours).

    Repeated log rows are one call. Calls are counted per number and moment,
    then each calendar week is looked at together with the one before, so a
    number called all year is spread over many tasks.
    """
    number = ["call_center", "phone_number"]
    moments = (
        call_log.where(F.col("phone_number").isNotNull() & F.col("call_date").isNotNull())
        .repartition(*number, "call_date")
        .distinct()
        .groupBy(*number, "call_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    week = F.floor(F.unix_date(F.to_date("call_date")) / 7)
    weeks = moments.select("*", F.posexplode(F.array(week, week + 1)).alias("is_context", "week"))
    counted = weeks.withColumn(
        "calls",
        F.expr(
            "sum(n) OVER (PARTITION BY call_center, phone_number, week ORDER BY call_date "
            "RANGE BETWEEN INTERVAL '6 23:59:59.999999' DAY TO SECOND PRECEDING AND CURRENT ROW)"
        ),
    )
    return counted.where((F.col("is_context") == 0) & (F.col("calls") > cap)).groupBy(*number).agg(
        F.max("calls").alias("most_calls"), F.sum("n").alias("breach_calls"), F.min("call_date").alias("first_breach")
    )


def do_not_call_list(call_log: DataFrame) -> DataFrame:
    """Per tenant, the numbers whose owners asked not to be called, with the calls made to them since.

    Numbers are compared by their digits. Repeated rows are one call. Only the
    calls after an opt-out are compared in full to find repeats.
    """
    number = ["call_center", "digits"]
    calls = call_log.withColumn("digits", F.regexp_replace("phone_number", "[^0-9]", "")).where(
        (F.col("digits") != "") & F.col("call_date").isNotNull()
    )
    listed = calls.where(F.col("status") == OPT_OUT_CODE).groupBy(*number).agg(F.min("call_date").alias("opted_out_at"))
    later = calls.join(listed, number).where(F.col("call_date") > F.col("opted_out_at")).distinct().groupBy(*number).agg(
        F.count(F.lit(1)).alias("calls_after"), F.max("call_date").alias("last_call_after")
    )
    return listed.join(later, number, "left").select(
        "call_center", F.col("digits").alias("phone_number"), "opted_out_at",
        F.coalesce("calls_after", F.lit(0)).cast("long").alias("calls_after"), "last_call_after",
    )


def write_do_not_call_list(spark: SparkSession, call_log: DataFrame, path: str) -> DataFrame:
    """Write :func:`do_not_call_list` as a new table for the dialer and read it back."""
    listed = do_not_call_list(call_log)
    listed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(listed.schema).parquet(path)


#: Columns that tell whose a log row is: its lead or, for a call without one, its number.
_OWNER = ["call_center", "_lead", "_number"]


def _owners_to_erase(call_log: DataFrame, requests: DataFrame) -> DataFrame:
    """The leads and numbers of people who asked to be forgotten.

    A call to a requested number makes its lead the person's, so numbers only
    tell for calls without a lead.
    """
    numbers = requests.select("call_center", "phone_number").dropna().distinct()
    leads = call_log.join(numbers, ["call_center", "phone_number"], "left_semi").select("call_center", "lead_id").dropna().distinct()
    return leads.select("call_center", F.col("lead_id").alias("_lead"), F.lit(None).cast("string").alias("_number")).unionByName(
        numbers.select("call_center", F.lit(None).cast("bigint").alias("_lead"), F.col("phone_number").alias("_number"))
    )


def _without_personal_data(log: DataFrame, owners: DataFrame) -> DataFrame:
    """``log`` with the personal columns of the owners' rows blanked; only rows that may be theirs are moved to be compared."""
    number = F.when(F.col("lead_id").isNull(), F.col("phone_number")) if "phone_number" in log.columns else F.lit(None).cast("string")
    keyed = with_possible_match(log.withColumns({"_lead": F.col("lead_id"), "_number": number}), owners, _OWNER, "_possible")
    marks = owners.select(*[F.col(c).alias(f"_their{c}") for c in _OWNER], F.lit(True).alias("_theirs"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_their{c}")) for c in _OWNER])
    compared = keyed.where("_possible").join(marks, same, "left").select(
        *[F.when(F.col("_theirs").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in log.columns]
    )
    return keyed.where(~F.col("_possible")).select(*log.columns).unionByName(compared)


def erase_personal_data(call_log: DataFrame, agent_log: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both logs without the number, lead and comments of people who asked to be forgotten.

    ``requests`` holds ``(call_center, phone_number)``. A person's leads are
    those of calls to the number; rows with the number or one of the leads are
    blanked in these columns and stay otherwise as they are.
    """
    owners = _owners_to_erase(call_log, requests)
    return _without_personal_data(call_log, owners), _without_personal_data(agent_log, owners)


def write_erased_logs(
    spark: SparkSession, call_log: DataFrame, agent_log: DataFrame, requests: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Write both logs after :func:`erase_personal_data` in full to new tables under ``target`` and read them back."""
    written = []
    owners = _owners_to_erase(call_log, requests).persist()  # not a checkpoint, whose files would outlive the erasure
    try:
        for name, log in (("call_log", call_log), ("agent_log", agent_log)):
            path = f"{target.rstrip('/')}/{name}.parquet"
            erased = _without_personal_data(log, owners)
            erased.write.mode("errorifexists").parquet(path)
            written.append(spark.read.schema(erased.schema).parquet(path))
    finally:
        owners.unpersist()
    return written[0], written[1]
