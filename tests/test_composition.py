"""The fused scorecard equals the roster joined to the eight standalone metrics."""

from __future__ import annotations

from collections import Counter

from dialmetrics.operators import agents, metrics
from dialmetrics.operators.windows import day_window
from dialmetrics.plans.scorecard import agent_scorecard, attach_metrics, zero_fill
from dialmetrics.schemas import SCORECARD_COLUMNS
from dialmetrics.sources.tables import read_dialer_tables


def test_fused_plan_equals_metric_by_metric(spark, odd):
    t = read_dialer_tables(spark, odd)
    day = "2024-02-29"
    calls = day_window(t.call_log, "call_date", day)
    activity = day_window(t.agent_log, "event_time", day)
    composed = attach_metrics(
        agents.agent_roster(activity, t.dialer_users),
        metrics.total_calls(calls),
        metrics.human_answered_calls(calls, t.system_statuses),
        metrics.drop_calls(calls),
        metrics.booked_calls(activity, t.system_statuses, t.campaign_statuses),
        metrics.answering_machine_calls(activity),
        metrics.adc_calls(calls),
        metrics.average_wait_sec(activity),
        metrics.total_dialer_time(activity, t.dialer_users),
    )
    composed = zero_fill(composed, [c for c in SCORECARD_COLUMNS if c.endswith(("_calls", "_sec", "_time"))])
    got = Counter(map(tuple, composed.select(*SCORECARD_COLUMNS).collect()))
    assert got == Counter(map(tuple, agent_scorecard(t, day).collect()))
