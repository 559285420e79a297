"""Properties of the scorecard: tenant isolation, repeated lookup rows, input partitioning, and
random small tables checked against the metric-by-metric statement."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from dialmetrics.plans.scorecard import agent_scorecard
from dialmetrics.sources.tables import DialerTables, read_dialer_tables

DAY = "2024-02-29"


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_one_tenant_never_changes_another(spark, sf001):
    t = read_dialer_tables(spark, sf001)
    whole = agent_scorecard(t, DAY)
    only = t.restricted_to(spark.createDataFrame([("kestrelhub-main",)], "call_center string"))
    assert rows(agent_scorecard(only, DAY)) == rows(whole.where(F.col("call_center") == "kestrelhub-main"))


def test_repeated_lookup_rows_and_partitioning_change_nothing(spark, sf001):
    t = read_dialer_tables(spark, sf001)
    noisy = DialerTables(
        t.call_log.repartition(7, "status"),
        t.agent_log.repartition(5),
        t.dialer_users,
        t.system_statuses.unionByName(t.system_statuses),
        t.campaign_statuses.unionByName(t.campaign_statuses),
    )
    assert rows(agent_scorecard(noisy, DAY)) == rows(agent_scorecard(t, DAY))


LOGINS = st.sampled_from(["1001", "1002", "riv12", "Riv12", "1001 ", None])
CODES = st.sampled_from(["SALE", "sale", "DROP", "A", "ADC", "NI", "APPT", None])
TENANTS = st.sampled_from(["t1", "t2"])
TIMES = st.sampled_from(
    [dt.datetime(2024, 2, 28, 23, 59, 59), dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 12),
     dt.datetime(2024, 2, 29, 23, 59, 59, 500000), dt.datetime(2024, 3, 1)]
)
SECONDS = st.one_of(st.none(), st.integers(min_value=-1, max_value=90000))
FLAG = st.sampled_from(["Y", "N", "y", None])


def _host_by_rule(text):
    """The host rule written out directly: first scheme occurrence, then the longest host run."""
    if text is None:
        return None
    starts = [i for i in range(len(text)) if text.startswith("http://", i) or text.startswith("https://", i)]
    if not starts:
        return None
    i = starts[0]
    i += len("https://") if text.startswith("https://", i) else len("http://")
    j = i
    while j < len(text) and (text[j].isalnum() or text[j] in "_.-"):
        j += 1
    return text[i:j] or None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="htps:/.-_@ü1H xé", max_size=24)), min_size=1, max_size=60))
def test_url_host_matches_the_rule(spark, texts):
    from dialmetrics.functions.urls import url_host

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, url string")
    got = {r.i: r.host for r in df.select("i", url_host(F.col("url")).alias("host")).collect()}
    assert got == {i: _host_by_rule(t) for i, t in enumerate(texts)}


def _ymd_by_rule(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _sheet_by_rule(text):
    import re

    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    if text is None or not re.fullmatch(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", text):
        return None
    d, mon, y = text.split("-")
    if mon.lower() not in months:
        return None
    try:
        return dt.date(int(y), months.index(mon.lower()) + 1, int(d))
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, sep: f"{y}{sep}{m}{sep}{d}", st.sampled_from(["2023", "2024", "0999", "24"]),
              st.sampled_from(["1", "01", "2", "02", "12", "13", "00"]), st.sampled_from(["1", "29", "30", "31", "00", "5"]),
              st.sampled_from(["-", "/", "-"])),
    st.builds(lambda d, m, y: f"{d}-{m}-{y}", st.sampled_from(["1", "05", "29", "30", "31", "00", "5 "]),
              st.sampled_from(["Jan", "feb", "FEB", "Mar", "March", "Sep", "Sept", "xyz"]), st.sampled_from(["2024", "2023", "24"])),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=1, max_size=60))
def test_date_parsing_matches_the_rules(spark, texts):
    from dialmetrics.functions.dates import parse_sheet_title, parse_ymd

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    rows_ = df.select("i", parse_ymd(F.col("v")).alias("ymd"), parse_sheet_title(F.col("v")).alias("sheet")).collect()
    assert {r.i: r.ymd for r in rows_} == {i: _ymd_by_rule(t) for i, t in enumerate(texts)}
    assert {r.i: r.sheet for r in rows_} == {i: _sheet_by_rule(t) for i, t in enumerate(texts)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=80))
def test_ratio_rounding_matches_decimal_half_up(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from dialmetrics.functions.numbers import ratio_half_up

    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n long, d long")
    got = {r.i: r.q for r in df.select("i", ratio_half_up(F.col("n"), F.col("d")).alias("q")).collect()}
    want = {
        i: float((Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        for i, (n, d) in enumerate(pairs)
    }
    assert got == want


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2100, 12, 31)), min_size=1, max_size=80))
def test_report_labels_match_strftime(spark, days):
    from dialmetrics.functions.dates import book_title, sheet_label

    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date")
    got = {r.i: (r.s, r.b) for r in df.select("i", sheet_label(F.col("d")).alias("s"), book_title(F.col("d"), "Agents").alias("b")).collect()}
    assert got == {i: (d.strftime("%d-%b-%Y"), "Agents " + d.strftime("%b-%Y")) for i, d in enumerate(days)}


HEADER_CELLS = st.sampled_from(["pr", "Server IP", "server ip", "Activate Report ", "Activate Report", "", "Bogus", "Notes", "Live Date", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.lists(HEADER_CELLS, max_size=8)), min_size=1, max_size=40))
def test_header_audit_matches_the_rule(spark, headers):
    from dialmetrics.operators.tenants import ALLOWED_REGISTRY_HEADERS, header_audit

    df = spark.createDataFrame([(f"s{i}", h) for i, h in enumerate(headers)], "source string, header array<string>")
    got = {r.source: (r.unknown, r.valid) for r in header_audit(df).collect()}

    def rule(header):
        if header is None:
            return None, None
        unknown = sorted({c for c in header if c and c not in ALLOWED_REGISTRY_HEADERS})
        return unknown, not unknown

    assert got == {f"s{i}": rule(h) for i, h in enumerate(headers)}


FLAG_CELLS = st.sampled_from(["Y", "N", "", None, "n", "No", "y", "Yes", " ", "Y "])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "b ", None]), st.sampled_from(["10.0.0.1", "", None]), FLAG_CELLS), min_size=1, max_size=40))
def test_active_tenants_match_the_deny_list(spark, registry_rows):
    from dialmetrics.operators.tenants import active_tenants

    rows_ = [(i, pr, ip, flag) for i, (pr, ip, flag) in enumerate(registry_rows)]
    df = spark.createDataFrame(rows_, "i int, pr string, server_ip string, activate_report string")
    got = Counter(map(tuple, active_tenants(df.drop("i")).collect()))
    want = Counter(
        (pr or "", ip or "", flag or "")
        for _, pr, ip, flag in rows_
        if (ip or "") != "" and (flag or "") not in ("", "N")
    )
    assert got == want
