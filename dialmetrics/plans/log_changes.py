"""Finding the tenant-days whose log rows changed since a load, without scoring or keeping the earlier rows.

A load stores one fingerprint per log, tenant and day. Later, the logs' new
fingerprints name the days to restate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("source", "call_center", "log_date")


def tenant_day_fingerprints(call_log: DataFrame, agent_log: DataFrame) -> DataFrame:
    """Per log (``source``), tenant and day, ``row_count`` and a ``fingerprint`` of the rows in any order.

    The fingerprint adds up 64-bit row hashes, so repeated rows count as often
    as they occur. Rows without a time share the NULL day.
    """
    prints = []
    for name, log, at in (("call_log", call_log, "call_date"), ("agent_log", agent_log, "event_time")):
        columns = sorted(log.columns)
        # the hash skips NULLs, so their places are hashed as well
        row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        prints.append(
            log.select(F.lit(name).alias("source"), "call_center", F.to_date(at).alias("log_date"), row.cast("decimal(19,0)").alias("h"))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("row_count"), F.sum("h").alias("fingerprint"))
        )
    return prints[0].unionByName(prints[1])


def changed_tenant_days(before: DataFrame, now: DataFrame) -> DataFrame:
    """The days whose fingerprints differ: ``source``, ``call_center``, ``log_date``, ``rows_before``, ``rows_now``.

    A day that only one side has counts 0 rows on the other.
    """
    sides = before.withColumn("new", F.lit(False)).unionByName(now.withColumn("new", F.lit(True)))
    zero = F.lit(0).cast("long")

    def of(value: str, new: bool):
        return F.max(F.when(F.col("new") == new, F.col(value)))

    both = sides.groupBy(*KEY).agg(
        F.coalesce(of("row_count", False), zero).alias("rows_before"), F.coalesce(of("row_count", True), zero).alias("rows_now"),
        of("fingerprint", False).eqNullSafe(of("fingerprint", True)).alias("same"),
    )
    return both.where((F.col("rows_before") != F.col("rows_now")) | ~F.col("same")).drop("same")
