"""The JDBC paths without a database: the pushed day query, the conformed extract and the typed sink rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dialmetrics.plans.scorecard import agent_scorecard
from dialmetrics.sinks.history import jdbc_history_rows
from dialmetrics.sources.jdbc import conform_extract, day_query
from tests import fixture


def test_day_query_is_half_open():
    q = day_query("call_log", "call_date", dt.date(2024, 2, 29))
    assert "call_date >= TIMESTAMP '2024-02-29 00:00:00'" in q
    assert "call_date < TIMESTAMP '2024-03-01 00:00:00'" in q


def test_conformed_extract_keeps_wall_clock(spark):
    raw = fixture.tables(spark).call_log.drop("call_center").withColumn(
        "call_date", F.col("call_date").cast("timestamp")
    )
    out = conform_extract(raw, "east", "call_log")
    assert out.columns[0] == "call_center" and "agent_id" in out.columns and "user" not in out.columns
    assert dict(out.dtypes)["call_date"] == "timestamp_ntz"
    assert {r.call_date for r in out.collect()} == {dt.datetime(2024, 1, 15, 12)}
    assert {r.call_center for r in out.collect()} == {"east"}


def test_jdbc_rows_are_typed_and_grouped_by_tenant(spark):
    rows = jdbc_history_rows(agent_scorecard(fixture.tables(spark), fixture.DAY))
    types = dict(rows.dtypes)
    assert types["total_calls"] == "int" and types["average_wait_sec"] == "float" and types["log_date"] == "date"
    per_partition = rows.rdd.mapPartitions(lambda it: [sorted({r.call_center for r in it})]).collect()
    tenants = [t for part in per_partition for t in part]
    assert len(tenants) == len(set(tenants))


def test_staging_tenant_sources_in_batches(spark, sf001, scratch):
    from collections import Counter

    from dialmetrics.sources.jdbc import stage_tenant_sources
    from dialmetrics.sources.staging import read_staged
    from dialmetrics.sources.tables import read_export

    calls = read_export(spark, sf001, "call_log")
    day = dt.date(2024, 2, 29)

    def from_parquet(spark_, tenant, url, day_, table, name, options):
        # Stands in for a tenant database: "down" plays an unreachable server.
        if url == "down":
            raise ConnectionError(f"cannot reach {tenant}")
        from dialmetrics.functions.dates import in_days

        raw = calls.where((F.col("call_center") == tenant) & in_days(F.col("call_date"), day_)).drop("call_center")
        return conform_extract(raw.withColumn("call_date", F.col("call_date").cast("timestamp")), tenant, name)

    tenants = sorted(r.call_center for r in calls.select("call_center").distinct().collect())
    sources = {t: "ok" for t in tenants} | {"ghost-tenant": "down"}
    target = f"{scratch}/staged"
    failed = stage_tenant_sources(spark, sources, target, day, tenants_per_batch=4, extract=from_parquet)
    failed_again = stage_tenant_sources(spark, sources, target, day, tenants_per_batch=4, extract=from_parquet)
    assert set(failed) == set(failed_again) == {"ghost-tenant"}
    staged = read_staged(spark, target, "call_log").drop("log_date")
    expected = calls.where(in_days_col(day)).withColumnRenamed("user", "agent_id")
    assert Counter(map(tuple, staged.collect())) == Counter(map(tuple, expected.select(*staged.columns).collect()))


def in_days_col(day):
    from dialmetrics.functions.dates import in_days

    return in_days(F.col("call_date"), day)
