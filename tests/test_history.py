"""History write modes on the hand-built tables: backfill empties stale tenant-days, and is idempotent."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from dialmetrics.plans.scorecard import agent_scorecard
from dialmetrics.sinks import history
from tests import fixture


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_only_touches_written_partitions(spark, scratch):
    t = fixture.tables(spark)
    path = f"{scratch}/history"
    rows_day = agent_scorecard(t, fixture.DAY)
    history.append_history(rows_day, path)
    history.append_history(rows_day, path)
    history.replace_history(rows_day.where(F.col("call_center") == "east"), path)
    got = rows(history.read_history(spark, path))
    assert got == rows(rows_day.where(F.col("call_center") == "east").unionByName(
        rows_day.where(F.col("call_center") != "east")).unionByName(rows_day.where(F.col("call_center") != "east")))


def test_upsert_treats_null_names_as_equal(spark, scratch):
    t = fixture.tables(spark)
    path = f"{scratch}/history"
    day_rows = agent_scorecard(t, fixture.DAY).withColumn(
        "full_name", F.when(F.col("agent_id") == "u2", F.lit(None)).otherwise(F.col("full_name"))
    )
    history.upsert_history(spark, day_rows, path)
    history.upsert_history(spark, day_rows, path)
    assert rows(history.read_history(spark, path)) == rows(day_rows)


def test_emptying_a_tenant_day_leaves_other_files_alone(spark, scratch):
    t = fixture.tables(spark)
    path = f"{scratch}/history"
    scored = agent_scorecard(t, fixture.DAY)
    odd_name = scored.where(F.col("call_center") == "east").withColumn("call_center", F.lit("a/b: 100%"))
    history.append_history(scored.unionByName(odd_name), path)

    def files():
        held = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_modification_time", "call_center")
        return {tuple(r) for r in held.distinct().collect() if r.call_center != "a/b: 100%"}

    kept = files()
    stale = odd_name.select("call_center", "log_date").distinct()
    history.replace_tenant_days(spark, scored.limit(0), path, stale)
    assert files() == kept
    assert rows(history.read_history(spark, path)) == rows(scored)


def test_dedup_rewrites_only_tenant_days_with_repeats(spark, scratch):
    path = f"{scratch}/history"
    day_rows = agent_scorecard(fixture.tables(spark), fixture.DAY)
    history.append_history(day_rows, path)
    history.append_history(day_rows.where(F.col("call_center") == "east"), path)

    def files():
        held = spark.read.parquet(path).select("call_center", F.col("_metadata.file_path").alias("file")).distinct()
        return {(r.call_center == "east", r.file) for r in held.collect()}

    before = files()
    assert rows(history.dedup_history(spark, path)) == rows(day_rows)
    after = files()
    assert {f for f in before if not f[0]} == {f for f in after if not f[0]}
    assert not {f for f in before if f[0]} & after
    history.dedup_history(spark, path)
    assert files() == after


def test_history_is_found_without_listing_its_folders(spark, scratch):
    spark.range(40).selectExpr("id", "id AS day").write.partitionBy("day").parquet(f"{scratch}/many")
    spark.sparkContext.setJobGroup("looking", "")
    try:
        assert history.history_exists(spark, f"{scratch}/many") and not history.history_exists(spark, f"{scratch}/none")
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("looking")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_listing_history_takes_few_tasks_however_many_tenants_there_are(spark, scratch):
    tenants = spark.range(80).selectExpr("concat('t', id) AS call_center", "explode(array(date'2024-01-15', date'2024-01-16')) AS log_date")
    rows = tenants.selectExpr("*", "'1' AS agent_id", "'A' AS full_name", *[f"1 AS {c}" for c in history.SCORECARD_COLUMNS if c not in (
        "call_center", "log_date", "agent_id", "full_name"
    )])
    history.append_history(rows, f"{scratch}/history")
    spark.sparkContext.setJobGroup("listing", "")
    try:
        found = history.read_history(spark, f"{scratch}/history")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert sum(status.getStageInfo(s).numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert found.count() == 160
