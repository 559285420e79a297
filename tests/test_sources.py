"""Registry exports with sheet headings, and the command-line daily load."""

from __future__ import annotations

import csv
import os

from dialmetrics.__main__ import main
from dialmetrics.sinks.history import read_history
from dialmetrics.sources.registry import read_registry, registry_scan


def test_registry_scan_reads_sheet_headings(spark, scratch):
    # A made-up export that uses the sheet's own headings and has a credential column.
    rows = [("east", "secret", "192.0.2.1", "Y", "https://east.example", "2023-05-14"), ("west", None, "", None, None, None)]
    df = spark.createDataFrame(rows, "`pr` string, `Password` string, `Server IP` string, `Activate Report` string, `Vici URL` string, `Live Date` string")
    path = os.path.join(scratch, "sheet")
    df.write.option("header", True).csv(path)
    got = registry_scan(read_registry(spark, path, "csv"))
    assert got.columns == ["call_center", "server_ip", "activate_report", "dialer_url", "live_date"]
    assert {tuple(r) for r in got.collect()} == {
        ("east", "192.0.2.1", "Y", "https://east.example", "2023-05-14"), ("west", "", "", "", ""),
    }


def test_command_line_daily_load(spark, sf0001, scratch):
    history = os.path.join(scratch, "history")
    assert main(["daily-load", "--source", sf0001, "--history", history, "--day", "2024-02-29"]) == 0
    loaded = read_history(spark, history)
    assert loaded.count() > 0
    assert {r.log_date.isoformat() for r in loaded.select("log_date").distinct().collect()} == {"2024-02-29"}
    assert os.path.isdir(history + "_load_audit")


def test_command_line_stage_then_load(spark, sf0001, scratch):
    staged, history = os.path.join(scratch, "staged"), os.path.join(scratch, "history")
    assert main(["stage", "--source", sf0001, "--target", staged]) == 0
    assert main(["daily-load", "--source", sf0001, "--staged", staged, "--history", history, "--day", "2024-02-29"]) == 0
    direct = os.path.join(scratch, "direct")
    main(["daily-load", "--source", sf0001, "--history", direct, "--day", "2024-02-29"])
    from collections import Counter

    assert Counter(map(tuple, read_history(spark, history).collect())) == Counter(
        map(tuple, read_history(spark, direct).collect())
    )


def test_views_serve_sql(spark, sf0001):
    from dialmetrics.sources.tables import read_export, register_views

    assert "call_log" in register_views(spark, sf0001)
    got = spark.sql("SELECT call_center, COUNT(*) AS n FROM call_log GROUP BY call_center").collect()
    want = read_export(spark, sf0001, "call_log").groupBy("call_center").count().collect()
    assert {(r.call_center, r.n) for r in got} == {(r.call_center, r["count"]) for r in want}


def test_command_line_audit(spark, sf0001, scratch):
    from dialmetrics import jobs
    from dialmetrics.__main__ import AUDITS

    target = os.path.join(scratch, "audit")
    assert main(["audit", "--source", sf0001, "--target", target]) == 0
    for name in AUDITS:
        assert os.path.isdir(os.path.join(target, name))
    written = spark.read.parquet(os.path.join(target, "unmapped_status_codes"))
    assert written.count() == jobs.unmapped_status_codes(spark, sf0001).count()


def test_registry_reads_csv_as_spreadsheets_write_it(spark, scratch):
    cells = [["north", 'say "hi", x', "Y"], ["south", "two\nlines", "N"], ["east", "a\\", ""]]  # made up
    with open(f"{scratch}/registry.csv", "w", newline="") as file:
        csv.writer(file).writerows([["pr", "dialer_url", "activate_report"], *cells])
    got = registry_scan(read_registry(spark, f"{scratch}/registry.csv", "csv"))
    assert sorted((r.call_center, r.dialer_url, r.activate_report) for r in got.collect()) == sorted(map(tuple, cells))
