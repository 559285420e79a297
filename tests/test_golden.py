"""The hand-worked scorecard: roster rule, lookups, day bounds, NULL sums and repeated accounts."""

from __future__ import annotations

from dialmetrics.operators import agents, metrics
from dialmetrics.operators.tenants import active_tenant_names
from dialmetrics.operators.windows import day_window
from dialmetrics.plans import scorecard
from dialmetrics.sinks import history
from tests import fixture


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_scorecard_of_active_tenants(spark):
    t = fixture.tables(spark).restricted_to(active_tenant_names(fixture.registry(spark)))
    assert as_set(scorecard.agent_scorecard(t, fixture.DAY)) == fixture.EXPECTED


def test_excluded_tenant_is_scored_when_not_filtered(spark):
    rows = as_set(scorecard.agent_scorecard(fixture.tables(spark), fixture.DAY))
    assert {r[0] for r in rows} == {"east", "west", "off"}


def test_standalone_metrics_agree_with_the_fused_plan(spark):
    t = fixture.tables(spark)
    calls = day_window(t.call_log, "call_date", fixture.DAY)
    activity = day_window(t.agent_log, "event_time", fixture.DAY)
    total = {(r.call_center, r.agent_id): r.total_calls for r in metrics.total_calls(calls).collect()}
    assert total[("east", "u1")] == 5 and total[("east", None)] == 1 and total[("east", "u3")] == 1
    booked = {(r.call_center, r.agent_id): r.booked_calls for r in metrics.booked_calls(activity, t.system_statuses, t.campaign_statuses).collect()}
    assert booked == {("east", "u1"): 2, ("east", "u5"): 1, ("east", "u9"): 1}
    hours = {(r.agent_id, r.full_name): r.total_dialer_time for r in metrics.total_dialer_time(activity, t.dialer_users).collect()}
    assert hours[("u1", "Ana")] == 0.7889 and hours[("u2", "Ben")] is None and hours[("u5", "Eve B")] == 2.0
    waits = {(r.call_center, r.agent_id): r.average_wait_sec for r in metrics.average_wait_sec(activity).collect()}
    assert waits[("east", "u1")] == 15.0


def test_roster_keeps_each_name(spark):
    t = fixture.tables(spark)
    roster = agents.agent_roster(day_window(t.agent_log, "event_time", fixture.DAY), t.dialer_users)
    assert {(r.call_center, r.agent_id, r.full_name) for r in roster.collect()} == {
        ("east", "u1", "Ana"), ("east", "u2", "Ben"), ("east", "u5", "Eve"), ("east", "u5", "Eve B"),
        ("west", "u1", "Fay"), ("off", "u1", "Gus"),
    }
