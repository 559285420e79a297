"""Bookings and attempts per lead, log monitoring, opt-outs and erasure against their statements and by hand."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from dialmetrics import jobs
from dialmetrics.plans import compliance, lead_calls, log_monitoring, scorecard
from dialmetrics.sources.tables import DialerTables, read_dialer_tables, read_export
from dialmetrics.sqlfiles import load_sql
from tests.oracle import same_rows

PLANS = scorecard.__file__


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def few_leads(folder, scratch):
    """The tables with leads folded onto 50 numbers, so that most are called many times."""
    for name in ("call_log", "agent_log", "system_statuses", "campaign_statuses"):
        fold = " REPLACE (abs(lead_id % 50) AS lead_id)" if name.endswith("log") else ""
        duckdb.execute(f"COPY (SELECT *{fold} FROM '{os.path.join(folder, name)}.parquet') TO '{scratch}/{name}.parquet'")
    return scratch


def _read(spark, folder, *names):
    return [read_export(spark, folder, name) for name in names]


def test_booking_source_calls(spark, few_leads):
    tables = _read(spark, few_leads, "agent_log", "call_log", "system_statuses", "campaign_statuses")
    found = lead_calls.booking_source_calls(*tables)
    same_rows(found, few_leads, load_sql(PLANS, "booking_source_calls"))
    assert found.where("called_at is not null").count() > 100
    assert found.where("to_date(called_at) < to_date(booked_at)").count() > 0


def test_answer_chance(spark, few_leads):
    found = lead_calls.answer_chance_by_attempt(*_read(spark, few_leads, "call_log", "system_statuses"))
    same_rows(found, few_leads, load_sql(PLANS, "answer_chance_by_attempt"))


def test_load_volume(spark, folder):
    logs = _read(spark, folder, "call_log", "agent_log")
    found = log_monitoring.load_volume_alerts(*logs, "2024-03-16", 10, 0.7, 5)
    same_rows(found, folder, load_sql(PLANS, "load_volume_alerts", day="2024-03-16", days=10, least=5, share=0.7))


def test_peak_and_fair_comparison(spark, folder):
    same_rows(jobs.peak_concurrent_agents(spark, folder), folder, load_sql(PLANS, "peak_concurrent_agents"))
    same_rows(
        jobs.fair_agent_comparison(spark, folder, "2024-02-28", 20), folder,
        load_sql(PLANS, "fair_agent_comparison", day="2024-02-28", days=20),
    )


def test_do_not_call_list(spark, folder):
    same_rows(compliance.do_not_call_list(*_read(spark, folder, "call_log")), folder, load_sql(PLANS, "do_not_call_list"))


def test_change_days():
    calls = np.full(60, 200.0)
    answered = np.concatenate([np.full(20, 60.0), np.full(25, 20.0), np.full(15, 61.0)])
    assert log_monitoring.change_days(answered, calls, 20) == [20, 45]
    assert log_monitoring.change_days(np.full(60, 60.0), calls, 20) == []
    assert log_monitoring.change_days(np.array([0.0, 0.0, 100.0]), np.array([100.0, 100.0, 100.0]), 20) == [2]
    assert log_monitoring.change_days(np.zeros(1), np.ones(1), 20) == []


def test_answer_rate_shifts(spark):
    def tenant(name, shift_day):
        for day in range(1, 29):
            answered = 4 if day < shift_day else 1
            yield from ((name, f"2024-02-{day:02d} 10:00:00", "SALE" if i < answered else "NA") for i in range(10))

    calls = spark.createDataFrame([*tenant("a", 15), *tenant("b", 99)], "call_center string, at string, status string")
    calls = calls.select("call_center", F.col("at").cast("timestamp_ntz").alias("call_date"), "status")
    codes = spark.createDataFrame([("a", "SALE", "Y"), ("b", "SALE", "Y"), ("b", "NA", "N")], "call_center string, status string, human_answered string")
    found = log_monitoring.answer_rate_shifts(calls, codes).collect()
    assert [(r.call_center, str(r.shift_date), r.rate_before, r.rate_after) for r in found] == [("a", "2024-02-15", 0.4, 0.1)]


def test_erasure_keeps_rows_and_scorecards(spark, few_leads, folder, scratch):
    calls, activity = _read(spark, few_leads, "call_log", "agent_log")
    asked = calls.where("status = 'DNC'").select("call_center", "phone_number")
    after = compliance.write_erased_logs(spark, calls, activity, asked, f"{scratch}/erased")

    def rows(df, *without):
        return Counter(map(tuple, df.drop(*without).collect()))

    assert rows(after[0], *compliance.PERSONAL_COLUMNS) == rows(calls, *compliance.PERSONAL_COLUMNS)
    assert rows(after[1], "lead_id") == rows(activity, "lead_id")
    gone = {tuple(r) for r in asked.dropna().collect()}
    leads = {(r.call_center, r.lead_id) for r in calls.collect() if (r.call_center, r.phone_number) in gone and r.lead_id is not None}
    assert gone and leads
    assert not gone & {(r.call_center, r.phone_number) for r in after[0].collect()}
    assert not leads & {(r.call_center, r.lead_id) for log in after for r in log.select("call_center", "lead_id").collect()}
    kept = [r for r in calls.collect() if (r.call_center, r.phone_number) not in gone and (r.call_center, r.lead_id) not in leads]
    assert not Counter(map(tuple, kept)) - rows(after[0])
    again = compliance.erase_personal_data(*after, asked)
    assert [rows(log) for log in again] == [rows(log) for log in after]
    tables = read_dialer_tables(spark, folder)
    erased = DialerTables(*after, tables.dialer_users, tables.system_statuses, tables.campaign_statuses)
    assert rows(scorecard.agent_scorecard(erased, "2024-02-26", 28)) == rows(scorecard.agent_scorecard(tables, "2024-02-26", 28))
