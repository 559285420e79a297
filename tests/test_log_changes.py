"""Changed tenant-days against a plain comparison of all rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dialmetrics.plans.log_changes import changed_tenant_days, tenant_day_fingerprints
from dialmetrics.sources.tables import read_export

TIMES = {"call_log": "call_date", "agent_log": "event_time"}


def _rows_by_day(logs):
    days = defaultdict(Counter)
    for name, log in logs.items():
        for row in log.collect():
            at = row[TIMES[name]]
            days[name, row.call_center, at and at.date()][tuple(row)] += 1
    return days


def test_changed_days_equal_a_full_comparison(spark, odd, scratch):
    before = {name: read_export(spark, odd, name) for name in TIMES}
    calls, activity = before["call_log"], before["agent_log"]
    number = F.pmod(F.xxhash64(*calls.columns), F.lit(97))
    now = {
        # lost rows, repeated rows and a value that moves to another column
        "call_log": calls.where(number != 3).unionByName(calls.where(number == 5)),
        "agent_log": activity.withColumn("status", F.when(F.col("agent_log_id") % 101 == 0, None).otherwise(F.col("status"))),
    }
    tenant_day_fingerprints(*before.values()).write.parquet(f"{scratch}/prints")
    stored = spark.read.parquet(f"{scratch}/prints")
    got = changed_tenant_days(stored, tenant_day_fingerprints(*now.values())).collect()
    old, new = _rows_by_day(before), _rows_by_day(now)
    want = {(*k, old[k].total(), new[k].total()) for k in {*old, *new} if old[k] != new[k]}
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_order_and_partitions_do_not_matter(spark, sf0001):
    logs = [read_export(spark, sf0001, name) for name in TIMES]
    dealt = [log.repartition(5).select(*reversed(log.columns)) for log in logs]
    assert changed_tenant_days(tenant_day_fingerprints(*logs), tenant_day_fingerprints(*dealt)).count() == 0


def test_nulls_in_different_columns_differ(spark):
    rows = "call_center string, call_date timestamp_ntz, user string, status string"
    activity = spark.createDataFrame([], "call_center string, event_time timestamp_ntz")
    one, other = (spark.createDataFrame([("a", None, *r)], rows) for r in (("x", None), (None, "x")))
    changed = changed_tenant_days(tenant_day_fingerprints(one, activity), tenant_day_fingerprints(other, activity))
    assert [tuple(r) for r in changed.collect()] == [("call_log", "a", None, 1, 1)]
