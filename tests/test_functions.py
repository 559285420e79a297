"""Edge cases of the column functions and label operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dialmetrics.functions.dates import in_days, parse_sheet_title, parse_ymd
from dialmetrics.functions.numbers import ratio_half_up
from dialmetrics.functions.urls import report_url, url_host
from dialmetrics.operators.tenants import exclude_rows, header_audit


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_day_bounds_are_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 23, 59, 59, 500000),), (dt.datetime(2024, 1, 16),), (dt.datetime(2024, 1, 15),), (None,)],
        "t timestamp_ntz",
    )
    kept = [r.t for r in df.where(in_days(F.col("t"), "2024-01-15")).collect()]
    assert sorted(kept) == [dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 15, 23, 59, 59, 500000)]


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 20000), (3, 20000), (2, 3), (-1, 20000), (5, 0), (None, 3)], "n long, d long")
    got = [r.q for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [0.0001, 0.0002, 0.6667, -0.0001, None, None]


def test_parse_ymd(spark):
    values = ["2024-01-05", "2024-1-5", "2024-02-30", "2024-01-05 10:00:00", "14/05/2023", "TBD", "", None]
    got = [r.d for r in one_col(spark, values).select(parse_ymd(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_parse_sheet_title(spark):
    values = ["05-Jan-2024", "5-jan-2024", "31-Feb-2024", "Sheet1", "05-January-2024", "05-Jan-2024 copy", "05-Jan-24", "00-Mar-2024"]
    got = [r.d for r in one_col(spark, values).select(parse_sheet_title(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5)] + [None] * 6


def test_url_hosts(spark):
    # Made-up links, including a user part and a non-ASCII host.
    values = [
        "https://a.example.com:8443/x", "https://bob:pw@a.example.com/", "see http://münchen.example/x",
        "a.example.com", "HTTP://A.example.com", "http:// x http://late.example", None,
    ]
    got = [r.h for r in one_col(spark, values).select(url_host(F.col("v")).alias("h")).collect()]
    assert got == ["a.example.com", "bob", "münchen.example", None, None, None, None]


def test_report_url_keeps_empty_first_argument(spark):
    got = one_col(spark, ["h"]).select(report_url(F.col("v"), "p", "", ["a=1", "b=2"]).alias("u")).first().u
    assert got == "https://h/p?&a=1&b=2"


def test_exclusion_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame(
        [("a", "1", "Y"), ("b", "1", "n"), ("c", "1", "No"), ("d", "1", " "), ("e", "1", "N"), ("f", "1", None), ("g", None, "Y")],
        "pr string, ip string, r string",
    )
    kept = {r.pr for r in exclude_rows(df, [("ip", ""), ("r", "N"), ("r", "")]).collect()}
    assert kept == {"a", "b", "c", "d"}
    assert exclude_rows(df, []).count() == df.count()


def test_header_audit(spark):
    df = spark.createDataFrame(
        [("s1", ["pr", "Server IP", "Activate Report"]), ("s2", ["pr", "", "Live Date", "pr"]),
         ("s3", ["pr", "Bogus", "server ip", "Bogus"]), ("s4", []), ("s5", None)],
        "source string, header array<string>",
    )
    got = {r.source: (r.unknown, r.valid) for r in header_audit(df).collect()}
    assert got == {
        "s1": ([], True), "s2": ([], True), "s3": (["Bogus", "server ip"], False), "s4": ([], True), "s5": (None, None),
    }


def test_union_tenants_tags_rows(spark):
    from dialmetrics.operators.tenants import union_tenants

    a = spark.createDataFrame([("x", 1), ("x", 1)], "k string, v int")
    b = spark.createDataFrame([(2, "y")], "v int, k string")
    got = sorted(tuple(r) for r in union_tenants({"east": a, "west": b}).collect())
    assert got == [("east", "x", 1), ("east", "x", 1), ("west", "y", 2)]
