"""Accounts over time, shifts, forecasts, dialling limits and loads from tenants' own sources."""

from __future__ import annotations

import datetime as dt
import threading
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dialmetrics import jobs, schemas
from dialmetrics.plans import scorecard as plans_mod
from dialmetrics.plans.account_history import account_history
from dialmetrics.operators.tenants import active_tenant_names
from dialmetrics.plans.source_load import tenant_source_load
from dialmetrics.plans.staffing import agent_shifts, call_volume_forecast
from dialmetrics.sinks.history import read_history
from dialmetrics.sources.tables import read_export
from dialmetrics.sqlfiles import load_sql
from tests.conftest import data_root
from tests.oracle import same_rows

PLANS = plans_mod.__file__


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_account_history(spark, folder):
    same_rows(account_history(read_export(spark, folder, "account_changes")), folder, load_sql(PLANS, "account_history"))


def test_shifts(spark, folder):
    same_rows(jobs.agent_shifts(spark, folder, 4), folder, load_sql(PLANS, "agent_shifts", gap_hours=4))


def test_drop_rate(spark, folder):
    same_rows(
        jobs.drop_rate_compliance(spark, folder, 7, 0.03), folder,
        load_sql(PLANS, "drop_rate_compliance", days=7, limit=0.03),
    )


@pytest.mark.parametrize("cap", [1, 2])
def test_repeat_dials(spark, folder, cap):
    same_rows(jobs.repeat_dial_breaches(spark, folder, cap), folder, load_sql(PLANS, "repeat_dial_breaches", cap=cap))


def test_shift_across_midnight_and_exact_gap(spark):
    def row(n, at, talk):
        return ("east", n, "ann", None, dt.datetime.fromisoformat(at), None, None, None, -5, talk, None, None, None, None, None)

    rows = [
        row(1, "2024-03-01 22:00", 3600), row(1, "2024-03-01 22:00", 3600), row(2, "2024-03-02 03:00", 60),
        row(3, "2024-03-02 07:01:01", 0),
    ]
    shifts = agent_shifts(spark.createDataFrame(rows, schemas.AGENT_LOG)).orderBy("shift_start").collect()
    assert [(s.activity_rows, s.talk_sec) for s in shifts] == [(2, 3660), (1, 0)]
    assert shifts[0].shift_end == dt.datetime(2024, 3, 2, 3, 1)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_week_and_ignores_the_future(spark, tables):
    calls = read_export(spark, os.path.join(data_root(), tables), "call_log")
    day = dt.datetime(2024, 3, 18)
    forecast = {(r.call_center, r.window_start): r.expected_calls for r in call_volume_forecast(calls, day).collect()}
    known = calls.where(F.col("call_date") < F.lit("2024-03-18").cast("timestamp_ntz"))
    assert forecast == {(r.call_center, r.window_start): r.expected_calls for r in call_volume_forecast(known, day).collect()}
    tenants = {r.call_center for r in known.select("call_center").distinct().collect()}
    assert {t for t, _ in forecast} == tenants and len(forecast) == 168 * len(tenants)
    hours = Counter(
        (r.call_center, r.call_date.replace(minute=0, second=0, microsecond=0))
        for r in calls.where("call_date is not null").select("call_center", "call_date").collect()
    )
    ours = sum((e - hours[k]) ** 2 for k, e in forecast.items())
    last_week = sum((hours[t, at - dt.timedelta(7)] - hours[t, at]) ** 2 for t, at in forecast)
    assert ours < last_week


def test_batches_of_tenants_are_read_side_by_side(spark, scratch, sf001):
    registry = read_export(spark, sf001, "registry")
    tenants = [r.call_center for r in active_tenant_names(registry).where("call_center != ''").limit(2).collect()]
    both = threading.Barrier(len(tenants))

    def read(tenant, name, day):
        both.wait(timeout=60)  # breaks, and the tenant fails, unless the other one is being read too
        return read_export(spark, sf001, name).where(F.col("call_center") == tenant).drop("call_center")

    listed = registry.where(F.col("pr").isin(tenants))
    outcomes = tenant_source_load(spark, listed, read, f"{scratch}/history", "2024-02-29", tenants_per_batch=1).collect()
    assert sorted(r.call_center for r in outcomes) == sorted(tenants)
    assert {r.error for r in outcomes} == {None}
