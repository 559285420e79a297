"""Wide log rows stay where they are unless their key may match."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dialmetrics.operators.key_filter import with_possible_match
from dialmetrics.operators.quality import duplicate_rows
from dialmetrics.plans.compliance import erase_personal_data
from dialmetrics.sources.tables import read_export
from tests.test_plan_shape import formatted_plan


@pytest.fixture
def large_joins(spark):
    """Plans as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def wide_exchanges(df) -> list[str]:
    """The exchanges that move the comments of calls."""
    nodes = re.split(r"\n(?=\(\d+\) )", formatted_plan(df))
    return [n for n in nodes if re.match(r"\(\d+\) Exchange", n) and "comments" in n]


def test_no_match_is_lost_and_few_others_pass(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), F.lit(None).cast("string").alias("b"))
    keys = rows.where("a % 100 = 0 or a is null")
    found = with_possible_match(rows, keys, ["a", "b"], "possible").groupBy(F.expr("a is null or a % 100 = 0").alias("match")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("possible").alias("possible")
    )
    counts = {r.match: (r.n, r.possible) for r in found.collect()}
    assert counts[True] == (1000, 1000)
    assert counts[False][0] == 99_000 and counts[False][1] < 100


def test_repeats_are_found_without_moving_all_rows(spark, sf001, large_joins):
    moved = wide_exchanges(duplicate_rows(read_export(spark, sf001, "call_log"), "call_date", "call_log"))
    assert not [n for n in moved if "hashpartitioning(_hash" in n]


def test_erasure_moves_rows_once_at_most(spark, sf001, large_joins):
    calls, activity = (read_export(spark, sf001, name) for name in ("call_log", "agent_log"))
    asked = calls.where("status = 'DNC'").select("call_center", "phone_number")
    assert len(wide_exchanges(erase_personal_data(calls, activity, asked)[0])) == 1
