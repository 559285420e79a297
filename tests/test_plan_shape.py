"""Plan shape of the main jobs: one scan per log, pushed day filter, no Python UDF, no Cartesian product."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from dialmetrics import jobs


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str, table: str) -> list[str]:
    """The scan node descriptions that read ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if b.startswith("(") and "Scan parquet" in b.splitlines()[0] and f"/{table}.parquet" in b]


@pytest.mark.parametrize(
    "job",
    [
        lambda s, d: jobs.agent_scorecard(s, d, "2024-02-29"),
        lambda s, d: jobs.agent_scorecard_range(s, d, "2024-02-26", 28),
        lambda s, d: jobs.agent_range_summary(s, d, "2024-02-26", 28),
        lambda s, d: jobs.scorecard_reconciliation(s, d),
    ],
)
def test_one_scan_per_log(spark, sf001, job):
    plan = formatted_plan(job(spark, sf001))
    assert len(scans(plan, "call_log")) == 1
    assert len(scans(plan, "agent_log")) == 1
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    plan = formatted_plan(jobs.agent_scorecard(spark, sf001, "2024-02-29"))
    for table, col in (("call_log", "call_date"), ("agent_log", "event_time")):
        (scan,) = scans(plan, table)
        pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
        assert f"GreaterThanOrEqual({col},2024-02-29T00:00)" in pushed
        assert f"LessThan({col},2024-03-01T00:00)" in pushed
        schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
        assert "comments" not in schema and "phone_number" not in schema and "sub_status" not in schema


def test_both_logs_share_one_exchange(spark, sf001):
    """Logs are shuffled once, together; the other two exchanges are the small lookups."""
    plan = formatted_plan(jobs.agent_scorecard(spark, sf001, "2024-02-29"))
    nodes = [b for b in re.split(r"\n(?=\(\d+\) )", plan) if b.startswith("(")]
    shuffles = [b for b in nodes if b.splitlines()[0].split(")", 1)[1].strip() == "Exchange"]
    keyed = [b for b in shuffles if "log_date" in b and "agent_key" in b]
    assert len(keyed) == 1
    assert len(shuffles) == 3
