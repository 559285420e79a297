"""Watching the logs: days that arrived incomplete, and days since which people answer differently."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.dates import as_date
from dialmetrics.operators.statuses import human_answered_codes

#: Days back to the same weekdays that a day is compared with.
SAME_WEEKDAYS = (7, 14, 21)


def load_volume_alerts(
    call_log: DataFrame, agent_log: DataFrame, day: dt.date | str, days: int = 1, share: float = 0.625, least: int = 60
) -> DataFrame:
    """Per log, tenant and day, the number of rows and whether far fewer came than on that weekday before.

    ``expected_rows`` is the median of the same weekday in the three weeks
    before. A day is ``incomplete`` if at least ``least`` rows were expected
    and fewer than ``share`` of them came. Tenants of either log have a row
    for both, and for days without rows.
    """
    first = as_date(day)
    counts = None
    for name, log, at in (("call_log", call_log, "call_date"), ("agent_log", agent_log, "event_time")):
        counted = log.groupBy("call_center", F.to_date(at).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        counted = counted.withColumn("source", F.lit(name))
        counts = counted if counts is None else counts.unionByName(counted)
    # a day's count serves its own report and those of the three weeks after; every tenant has a blank row for each report
    serves = F.array(*[F.struct(F.date_add("day", n).alias("log_date"), F.lit(n).alias("back")) for n in (0, *SAME_WEEKDAYS)])
    known = counts.select("source", "call_center", F.inline(serves), "n")
    tenants = counts.select("call_center").distinct()
    blank = tenants.select(
        "call_center", F.explode(F.sequence(F.lit(first), F.date_add(F.lit(first), days - 1))).alias("log_date")
    ).select(F.explode(F.array(F.lit("call_log"), F.lit("agent_log"))).alias("source"), "*")
    rows = {n: F.coalesce(F.sum(F.when(F.col("back") == n, F.col("n"))), F.lit(0)) for n in (0, *SAME_WEEKDAYS)}
    in_range = F.col("log_date").between(F.lit(first), F.date_add(F.lit(first), days - 1))
    return (
        known.where(in_range).unionByName(blank, allowMissingColumns=True)
        .groupBy("source", "call_center", "log_date")
        .agg(rows[0].alias("row_count"), F.array_sort(F.array(*[rows[n] for n in SAME_WEEKDAYS]))[1].alias("expected_rows"))
        .withColumn("incomplete", (F.col("expected_rows") >= least) & (F.col("row_count") < share * F.col("expected_rows")))
    )


def _likelihood_ratio(answered: np.ndarray, calls: np.ndarray) -> np.ndarray:
    """For each day but the first, how much better two answer rates explain the days before it and from it on than one."""
    before, upto = np.cumsum(answered)[:-1], np.cumsum(calls)[:-1]
    rate = answered.sum() / calls.sum()
    total = np.zeros(len(before))
    for part, n in ((before, upto), (answered.sum() - before, calls.sum() - upto)):
        for seen, expected in ((part, n * rate), (n - part, n * (1 - rate))):
            some = seen > 0
            total[some] += seen[some] * np.log(seen[some] / expected[some])
    return 2 * total


def change_days(answered: np.ndarray, calls: np.ndarray, least: float) -> list[int]:
    """Places of the days on which the answer rate changes, found by splitting periods again and again."""
    found, open_ = [], [(0, len(calls))]
    while open_:
        start, end = open_.pop()
        if end - start < 2:
            continue
        gain = _likelihood_ratio(answered[start:end], calls[start:end])
        at = start + 1 + int(gain.argmax())
        if gain.max() > least:
            found.append(at)
            open_ += [(start, at), (at, end)]
    return sorted(found)


def answer_rate_shifts(call_log: DataFrame, system_statuses: DataFrame, least: float = 20.0) -> DataFrame:
    """Days since which people answer a tenant's calls more or less often, with the rates on both sides.

    ``least`` is the likelihood ratio that a change must exceed. The calls are
    counted per day first, so a tenant is as many rows as its log has days.
    """
    codes = human_answered_codes(system_statuses).withColumn("answered", F.lit(1))
    by_status = call_log.where(F.col("call_date").isNotNull()).groupBy(
        "call_center", F.to_date("call_date").alias("day"), "status"
    ).agg(F.count(F.lit(1)).alias("n"))
    daily = by_status.join(codes, ["call_center", "status"], "left").groupBy("call_center", "day").agg(
        F.sum("n").alias("calls"), F.sum(F.when(F.col("answered") == 1, F.col("n")).otherwise(0)).alias("answered")
    )

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        answered, calls = days.answered.to_numpy(dtype=float), days.calls.to_numpy(dtype=float)
        at = change_days(answered, calls, least)
        edges = [0, *at, len(days)]
        rates = [answered[a:b].sum() / calls[a:b].sum() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "call_center": days.call_center[0], "shift_date": days.day[at].to_numpy(), "rate_before": rates[:-1], "rate_after": rates[1:],
        })

    return daily.groupBy("call_center").applyInPandas(
        shifts, "call_center string, shift_date date, rate_before double, rate_after double"
    )
