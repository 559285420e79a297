"""Streaming jobs on the hand-built tables, stopped halfway and resumed from saved progress."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from dialmetrics.plans.scorecard import agent_scorecard
from dialmetrics.schemas import struct_of
from dialmetrics.sources.tables import DialerTables, read_dialer_tables, read_export
from dialmetrics.streaming import history_load, hourly
from dialmetrics.streaming.late_rows import LateRowLoad, late_rows
from dialmetrics.streaming.scorecard import current_scorecard, start_agent_day_facts
from dialmetrics.streaming.sinks import batch_path, write_batch
from tests import fixture


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _feed(t, scratch, part):
    """Write half of each log (by row order) as a new file in the incoming folders."""
    for name, df in (("call_log", t.call_log), ("agent_log", t.agent_log)):
        ordered = df.withColumn("_i", F.monotonically_increasing_id())
        n = df.count()
        ids = sorted(r._i for r in ordered.select("_i").collect())
        cut = ids[n // 2]
        chunk = ordered.where(F.col("_i") < cut) if part == 0 else ordered.where(F.col("_i") >= cut)
        chunk.drop("_i").coalesce(1).write.mode("append").parquet(f"{scratch}/in/{name}")


def test_streamed_scorecard_equals_batch(spark, scratch):
    t = fixture.tables(spark)
    facts, chk = f"{scratch}/facts", f"{scratch}/chk"
    for part in (0, 1):
        _feed(t, scratch, part)
        start_agent_day_facts(
            spark, f"{scratch}/in/call_log", f"{scratch}/in/agent_log", t, facts, chk, files_per_trigger=1
        ).awaitTermination()
    assert rows(current_scorecard(spark, facts, t.dialer_users)) == rows(agent_scorecard(t, None))


def test_streaming_history_load_loads_each_day_once(spark, scratch):
    t, reg = fixture.tables(spark), fixture.registry(spark)
    facts, chk, hist = f"{scratch}/facts", f"{scratch}/chk", f"{scratch}/history"
    for part in (0, 1):
        _feed(t, scratch, part)
        history_load.start_streaming_history_load(
            spark, f"{scratch}/in/call_log", f"{scratch}/in/agent_log", t, reg, facts, hist, chk, files_per_trigger=1
        ).awaitTermination()
    out = history_load.finish_streaming_history_load(spark, facts, t, reg, hist)
    again = history_load.finish_streaming_history_load(spark, facts, t, reg, hist)
    expected = agent_scorecard(t, None).where(F.col("call_center").isin("east", "west"))
    assert rows(out) == rows(expected) == rows(again)


def test_hourly_volume(spark, scratch):
    t = fixture.tables(spark)
    out, chk = f"{scratch}/hourly", f"{scratch}/chk"
    for part in (0, 1):
        _feed(t, scratch, part)
        hourly.start_hourly_call_volume(spark, f"{scratch}/in/call_log", out, chk, files_per_trigger=1).awaitTermination()
    got = {(r.call_center, r.calls, r.drops) for r in hourly.hourly_call_volume(spark, out).collect()}
    assert got == {("east", 7, 2), ("west", 1, 1)}


def test_replayed_batch_replaces_its_output(spark, scratch):
    from dialmetrics.schemas import struct_of
    from dialmetrics.streaming.sinks import latest_per_key, write_batch

    schema = struct_of("k string, v bigint")
    path = f"{scratch}/out"
    for batch_id, batch in enumerate([[("a", 1), ("b", 1)], [("a", 2)]]):
        write_batch(spark.createDataFrame(batch, schema), batch_id, path, schema, ["k"])
    write_batch(spark.createDataFrame([("a", 2)], schema), 1, path, schema, ["k"])
    got = {(r.k, r.v) for r in latest_per_key(spark, path, schema, ["k"]).collect()}
    assert got == {("a", 2), ("b", 1)}
    assert latest_per_key(spark, f"{scratch}/nothing", schema, ["k"]).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, scratch):
    t = fixture.tables(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        out, chk = f"{scratch}/hourly", f"{scratch}/chk"
        for part in (0, 1):
            _feed(t, scratch, part)
            hourly.start_hourly_call_volume(spark, f"{scratch}/in/call_log", out, chk, files_per_trigger=1).awaitTermination()
        got = {(r.call_center, r.window_start, r.calls) for r in hourly.hourly_call_volume(spark, out).collect()}
        noon = fixture.ts("2024-01-15 12:00:00")
        assert got == {("east", noon, 7), ("west", noon, 1)}
        assert rows(agent_scorecard(t, fixture.DAY).where(F.col("call_center") != "off")) == Counter(fixture.EXPECTED)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_log_that_runs_ahead_makes_no_rows_of_the_other_late(spark, scratch):
    t = fixture.tables(spark)
    spread = F.explode(F.sequence(F.lit(0), F.lit(19)))

    def over_20_days(log, column):
        days = log.withColumn("_day", spread)
        return days.withColumn(column, F.col(column) + F.make_dt_interval("_day"))

    calls, activity = over_20_days(t.call_log, "call_date"), over_20_days(t.agent_log, "event_time")
    for part in range(4):
        calls.where(F.floor(F.col("_day") / 5) == part).drop("_day").coalesce(1).write.mode("append").parquet(f"{scratch}/calls")
    activity.drop("_day").coalesce(1).write.parquet(f"{scratch}/activity")
    start_agent_day_facts(
        spark, f"{scratch}/calls", f"{scratch}/activity", t, f"{scratch}/facts", f"{scratch}/chk", files_per_trigger=1
    ).awaitTermination()
    whole = DialerTables(calls.drop("_day"), activity.drop("_day"), t.dialer_users, t.system_statuses, t.campaign_statuses)
    assert rows(current_scorecard(spark, f"{scratch}/facts", t.dialer_users)) == rows(agent_scorecard(whole, None))


def test_few_folders_are_read_however_many_batches_there_were(spark, scratch):
    from dialmetrics.schemas import struct_of
    from dialmetrics.streaming.sinks import FAN, covering_folders, latest_per_key, newest_batch, write_batch

    schema, path, want = struct_of("k bigint, v bigint"), f"{scratch}/out", {}
    for n in range(FAN * FAN + FAN + 2):
        batch = [(n % 5, n), (100 + n // 7, n)] if n != 3 else []  # one batch without rows
        want |= dict(batch)
        write_batch(spark.createDataFrame(batch, schema), n, path, schema, ["k"])
        if n == FAN - 1:  # a replay merges again
            write_batch(spark.createDataFrame(batch, schema), n, path, schema, ["k"])
    assert newest_batch(spark, path) == n
    current = latest_per_key(spark, path, schema, ["k"])
    assert {r.k: r.v for r in current.collect()} == want
    assert len(current.inputFiles()) == 4
    assert max(len(covering_folders(path, n)) for n in range(FAN**4)) == 4 * (FAN - 1)


def _late_by_hand(log, at, wait=dt.timedelta(days=1)):
    """Late rows per tenant and day of a log in file order, row by row."""
    newest, found = dt.datetime.min, Counter()
    for r in log:
        if r[at]:
            if newest > dt.datetime.combine(r[at].date(), dt.time()) + dt.timedelta(days=1) + wait:
                found[r.call_center, r[at].date()] += 1
            newest = max(newest, r[at])
    return found


def test_a_day_is_written_by_several_tasks(spark, scratch):
    schema = struct_of("day int, agent bigint, calls bigint")
    batch = spark.range(1000).selectExpr("1 AS day", "id AS agent", "id AS calls")
    write_batch(batch, 0, f"{scratch}/facts", schema, ["day", "agent"], group_by="day")
    written = spark.read.parquet(batch_path(f"{scratch}/facts", 0))
    assert written.count() == 1000 and len(written.inputFiles()) > 1


def test_late_rows_are_found_without_sorting_the_batch(spark, scratch, sf0001):
    load = LateRowLoad(spark, read_dialer_tables(spark, sf0001), read_export(spark, sf0001, "registry"), f"{scratch}/load", f"{scratch}/history")
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("place")
    rows = read_export(spark, sf0001, "call_log").select(F.lit("call_log").alias("log"), place, F.col("call_date").alias("at"))
    marked = load._mark_late(rows, {"call_log": None, "agent_log": None})
    plan = marked._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert "HashAggregate(" in aggregates[-1]  # the one that takes the rows


def test_event_instants_keep_the_wall_clock(spark):
    from dialmetrics.streaming.events import event_instant

    times = ["2024-03-10 02:30:59.123456", "1969-12-31 23:59:59.999999", "0099-02-28 00:00:00", "9999-12-31 12:34:56.5"]
    got = spark.createDataFrame([(x,) for x in times], "at string").select(
        event_instant(F.col("at").cast("timestamp_ntz")).alias("found"), F.expr("timestamp(at || 'Z')").alias("want")
    )
    assert got.where("found <=> want").count() == len(times)
