"""Laws the jobs promise, checked on the generated and odd tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dialmetrics import jobs
from dialmetrics.operators.quality import split_quarantine
from dialmetrics.plans.scorecard import agent_scorecard
from dialmetrics.sources import staging
from dialmetrics.sources.registry import read_registry, registry_scan
from dialmetrics.sources.tables import DialerTables, read_dialer_tables, read_export


def multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_registry_csv_and_parquet_agree(spark, odd, scratch):
    raw = read_export(spark, odd, "registry")
    csv_path = os.path.join(scratch, "registry_csv")
    raw.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(csv_path)
    from_csv = registry_scan(read_registry(spark, csv_path, "csv"))
    from_parquet = jobs.registry_export(spark, odd)
    assert multiset(from_csv) == multiset(from_parquet)


def test_quarantine_splits_every_row_once(spark, odd):
    log = read_export(spark, odd, "agent_log")
    passed, quarantined = split_quarantine(log)
    assert multiset(passed.unionByName(quarantined.drop("reason"))) == multiset(log)
    t = read_dialer_tables(spark, odd)
    clean = DialerTables(t.call_log, passed, t.dialer_users, t.system_statuses, t.campaign_statuses)
    assert multiset(agent_scorecard(clean, None)) == multiset(agent_scorecard(t, None))


def test_staged_tables_give_the_same_scorecard(spark, odd, scratch):
    target = os.path.join(scratch, "staged")
    staged_activity = staging.stage_exports(spark, odd, target)
    raw = read_export(spark, odd, "agent_log")
    assert staged_activity.count() == raw.count()
    back = {n: staging.read_staged(spark, target, n).withColumnRenamed("agent_id", "user") for n in
            ("call_log", "agent_log", "dialer_users", "system_statuses", "campaign_statuses")}
    t = DialerTables(back["call_log"].drop("log_date"), back["agent_log"].drop("log_date"), back["dialer_users"],
                     back["system_statuses"], back["campaign_statuses"])
    assert multiset(t.agent_log.select(*raw.columns)) == multiset(raw)
    assert multiset(agent_scorecard(t, None)) == multiset(agent_scorecard(read_dialer_tables(spark, odd), None))


def test_range_split_into_parts_gives_same_rows(spark, sf001):
    t = read_dialer_tables(spark, sf001)
    whole = agent_scorecard(t, "2024-03-01", 6)
    parts = agent_scorecard(t, "2024-03-01", 2).unionByName(agent_scorecard(t, "2024-03-03", 4))
    assert multiset(whole) == multiset(parts)


def test_lenient_scorecard_equals_exact_on_canonical_strings(spark, sf001):
    from dialmetrics.plans.scorecard import agent_scorecard_lenient

    t = read_dialer_tables(spark, sf001)

    def canon(df, logins=(), codes=()):
        for c in logins:
            df = df.withColumn(c, F.lower(F.rtrim(F.col(c))))
        for c in codes:
            df = df.withColumn(c, F.upper(F.rtrim(F.col(c))))
        return df

    c = DialerTables(
        canon(t.call_log, ["user"], ["status"]), canon(t.agent_log, ["user"], ["status"]),
        canon(t.dialer_users, ["user"]), canon(t.system_statuses, codes=["status"]),
        canon(t.campaign_statuses, codes=["status"]),
    )
    assert multiset(agent_scorecard_lenient(c, "2024-02-29")) == multiset(agent_scorecard(c, "2024-02-29"))


def test_approximate_counts_are_close(spark, sf001):
    approx = jobs.approx_active_agents(spark, sf001)
    exact = (
        read_export(spark, sf001, "call_log").where(F.col("call_date").isNotNull())
        .groupBy("call_center", F.to_date("call_date").alias("log_date"))
        .agg(F.count(F.lit(1)).alias("rows_exact"), F.count_distinct("user").alias("a"), F.count_distinct("lead_id").alias("l"))
    )
    rows = approx.join(exact, ["call_center", "log_date"]).collect()
    assert len(rows) == approx.count() == exact.count()
    assert all(r.rows == r.rows_exact for r in rows)
    off = [abs(r.agents - r.a) / max(r.a, 1) for r in rows] + [abs(r.leads - r.l) / max(r.l, 1) for r in rows]
    assert max(off) <= 0.10
    assert sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_wait_quantiles_are_present_values_near_their_rank(spark, sf001):
    import math

    q = {(r.call_center, r.log_date): r for r in jobs.wait_sec_quantiles(spark, sf001).collect()}
    waits = (
        read_export(spark, sf001, "agent_log").where(F.col("event_time").isNotNull() & F.col("wait_sec").isNotNull())
        .groupBy("call_center", F.to_date("event_time").alias("log_date"))
        .agg(F.sort_array(F.collect_list("wait_sec")).alias("w"))
        .collect()
    )
    assert len(waits) == len(q)
    for row in waits:
        got, values = q[(row.call_center, row.log_date)], row.w
        n = len(values)
        assert got.n == n
        for p, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_staged_scorecard_prunes_day_folders(spark, odd, scratch):
    from tests.test_plan_shape import formatted_plan

    target = os.path.join(scratch, "staged")
    staging.stage_exports(spark, odd, target)
    staged = staging.read_staged_tables(spark, target)
    day = "2024-02-29"
    assert multiset(agent_scorecard(staged, day)) == multiset(agent_scorecard(read_dialer_tables(spark, odd), day))
    plan = formatted_plan(agent_scorecard(staged, day))
    assert "PartitionFilters: [isnotnull(log_date" in plan and "log_date#" in plan
