"""Read-only jobs over a folder of dialer exports.

Each job reads the exports it needs from ``source`` (a folder holding
``<table>.parquet`` datasets), runs one query and returns a lazy DataFrame;
nothing is collected. Days default to yesterday, as in the daily schedule.
Jobs that write tables live in :mod:`dialmetrics.plans.loads` and
:mod:`dialmetrics.sinks.history`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dialmetrics.functions.dates import as_date, month_days
from dialmetrics.operators import agents, labels, metrics, quality, statuses, tenants
from dialmetrics.operators.windows import day_window, status_filter
from dialmetrics.plans import account_history, compliance, reports, scorecard, staffing
from dialmetrics.sources.registry import scan_registry
from dialmetrics.sources.tables import read_dialer_tables, read_export, table_path

Day = dt.date | str | None


def _calls(spark: SparkSession, source: str, day: Day, days: int = 1) -> DataFrame:
    return day_window(read_export(spark, source, "call_log"), "call_date", as_date(day), days)


def _activity(spark: SparkSession, source: str, day: Day, days: int = 1) -> DataFrame:
    return day_window(read_export(spark, source, "agent_log"), "event_time", as_date(day), days)


def _registry(spark: SparkSession, source: str) -> DataFrame:
    return read_export(spark, source, "registry")


# --- the scorecard -----------------------------------------------------------


def agent_scorecard(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Daily agent scorecard of every tenant in the logs."""
    return scorecard.agent_scorecard(read_dialer_tables(spark, source), as_date(day))


def agent_scorecard_range(spark: SparkSession, source: str, day: Day = None, days: int = 1) -> DataFrame:
    """Scorecard rows of ``days`` consecutive days, each day scored on its own."""
    return scorecard.agent_scorecard(read_dialer_tables(spark, source), as_date(day), days)


def agent_scorecard_case_insensitive(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Daily scorecard matching logins and codes ignoring case and trailing spaces."""
    return scorecard.agent_scorecard_lenient(read_dialer_tables(spark, source), as_date(day))


def agent_range_summary(spark: SparkSession, source: str, day: Day = None, days: int = 7) -> DataFrame:
    """One scorecard row per agent and name over a whole period."""
    return scorecard.agent_range_summary(read_dialer_tables(spark, source), as_date(day), days)


def monthly_report_rows(spark: SparkSession, source: str, month: str, title: str) -> DataFrame:
    """Scorecard rows of every day of a ``YYYY-MM`` month with sheet and book labels."""
    first, days = month_days(month)
    rows = scorecard.agent_scorecard(read_dialer_tables(spark, source), first, days)
    return labels.with_report_labels(rows, title)


def tenant_daily_totals(spark: SparkSession, source: str, day: Day = None, days: int = 1) -> DataFrame:
    """Tenant-level daily summary of the scorecard."""
    rows = scorecard.agent_scorecard(read_dialer_tables(spark, source), as_date(day), days)
    return reports.tenant_daily_totals(rows)


def top_agents_by_bookings(spark: SparkSession, source: str, day: Day = None, k: int = 3) -> DataFrame:
    """Per tenant, the ``k`` agents with most bookings on a day."""
    rows = scorecard.agent_scorecard(read_dialer_tables(spark, source), as_date(day))
    return reports.top_agents_by_bookings(rows, k)


def tenant_day_coverage(spark: SparkSession, source: str, day: Day = None, days: int = 1) -> DataFrame:
    """Active tenants by day with the scorecard's agents and calls, all pairs."""
    tables = read_dialer_tables(spark, source)
    active = tenants.active_tenants(_registry(spark, source))
    rows = scorecard.agent_scorecard(tables.restricted_to(active), as_date(day), days)
    return reports.tenant_day_coverage(active, rows, as_date(day), days)


def scorecard_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Raw log rows against scored rows, per tenant and day, over all days."""
    return reports.scorecard_reconciliation(read_dialer_tables(spark, source))


def calls_without_activity(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Calls of a day whose login is missing from the day's scorecard, with the reason."""
    return reports.calls_without_activity(read_dialer_tables(spark, source), as_date(day))


# --- scorecard building blocks ------------------------------------------------


def day_window_calls(spark: SparkSession, source: str, day: Day = None, days: int = 1) -> DataFrame:
    """Call log rows of ``days`` calendar days, stamped with ``log_date``."""
    return _calls(spark, source, day, days)


def day_window_activity(spark: SparkSession, source: str, day: Day = None, days: int = 1) -> DataFrame:
    """Activity log rows of ``days`` calendar days, stamped with ``log_date``."""
    return _activity(spark, source, day, days)


def calls_with_status(spark: SparkSession, source: str, day: Day = None, code: str = "DROP") -> DataFrame:
    """Calls of a day carrying one disposition code exactly."""
    return status_filter(_calls(spark, source, day), code).drop("log_date")


def flagged_statuses(spark: SparkSession, source: str, flag: str) -> DataFrame:
    """Per tenant, the system codes whose ``flag`` is set."""
    return statuses.flagged_statuses(read_export(spark, source, "system_statuses"), flag)


def sale_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Per tenant, the codes that are a sale in the system or any campaign statuses."""
    return statuses.sale_statuses(
        read_export(spark, source, "system_statuses"), read_export(spark, source, "campaign_statuses")
    )


def status_flags(spark: SparkSession, source: str) -> DataFrame:
    """Effective human-answered and sale flags per tenant and code."""
    return statuses.status_flags(
        read_export(spark, source, "system_statuses"), read_export(spark, source, "campaign_statuses")
    )


def human_answered_call_rows(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Calls of a day whose code the tenant flags as human-answered, each kept once."""
    codes = statuses.human_answered_codes(read_export(spark, source, "system_statuses"))
    return statuses.status_semi_join(_calls(spark, source, day), codes).drop("log_date")


def join_agent_names(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Activity rows of a day with the agent's account names."""
    activity = _activity(spark, source, day).drop("log_date")
    return agents.join_agent_names(activity, read_export(spark, source, "dialer_users"))


def agent_roster(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Agents reported on a day: activity that day and an account, one row per name."""
    return agents.agent_roster(_activity(spark, source, day), read_export(spark, source, "dialer_users"))


def total_calls(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Calls per login and day, every status counted."""
    return metrics.total_calls(_calls(spark, source, day))


def human_answered_calls(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Human-answered calls per login and day."""
    return metrics.human_answered_calls(_calls(spark, source, day), read_export(spark, source, "system_statuses"))


def drop_calls(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Dropped calls per login and day."""
    return metrics.drop_calls(_calls(spark, source, day))


def booked_calls(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Bookings per login and day, from the activity log."""
    return metrics.booked_calls(
        _activity(spark, source, day),
        read_export(spark, source, "system_statuses"),
        read_export(spark, source, "campaign_statuses"),
    )


def answering_machine_calls(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Answering-machine outcomes per login and day, from the activity log."""
    return metrics.answering_machine_calls(_activity(spark, source, day))


def adc_calls(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Disconnected-number calls per login and day."""
    return metrics.adc_calls(_calls(spark, source, day))


def average_wait_sec(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Mean wait between calls per login and day."""
    return metrics.average_wait_sec(_activity(spark, source, day))


def total_dialer_time(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Hours on the dialer per roster entry and day."""
    return metrics.total_dialer_time(_activity(spark, source, day), read_export(spark, source, "dialer_users"))


# --- registry -------------------------------------------------------------------


def registry_export(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """The registry export's used columns, blanks as ``''`` (Parquet or CSV export)."""
    path = table_path(source, "registry") if fmt == "parquet" else source
    return scan_registry(spark, path, fmt)


def active_tenants(spark: SparkSession, source: str) -> DataFrame:
    """Registry rows that pass the exclusion rules."""
    return tenants.active_tenants(_registry(spark, source))


def duplicate_active_tenants(spark: SparkSession, source: str) -> DataFrame:
    """Tenant names listed on more than one active registry row."""
    return tenants.duplicate_active_tenants(_registry(spark, source))


def tenant_union(spark: SparkSession, source: str) -> DataFrame:
    """Activity log of the active tenants, ``user`` renamed ``agent_id``."""
    log = tenants.tenant_union(read_export(spark, source, "agent_log"), _registry(spark, source))
    return log.withColumnRenamed("user", "agent_id")


def header_audit(spark: SparkSession, source: str) -> DataFrame:
    """Unknown header cells of each registry export."""
    return tenants.header_audit(read_export(spark, source, "sheet_headers"))


def active_tenant_links(
    spark: SparkSession, source: str, path: str, first_arg: str = "", args: Sequence[str] = ()
) -> DataFrame:
    """Dialer host and report link of every active registry row."""
    return tenants.active_tenant_links(_registry(spark, source), path, first_arg, args)


# --- labels and links ---------------------------------------------------------


def order_dated_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Dated worksheet tabs of each report book, newest first."""
    return labels.order_dated_snapshots(read_export(spark, source, "report_sheets"))


def parse_dates(spark: SparkSession, source: str) -> DataFrame:
    """Registry go-live dates parsed to dates."""
    return labels.parse_dates(_registry(spark, source))


def report_labels(spark: SparkSession, source: str, title: str) -> DataFrame:
    """Sheet label and book title of every day with activity."""
    return labels.report_labels(read_export(spark, source, "agent_log"), title)


def url_hosts(spark: SparkSession, source: str) -> DataFrame:
    """Host of each registry row's dialer link."""
    return labels.url_hosts(_registry(spark, source))


def report_urls(
    spark: SparkSession, source: str, path: str, first_arg: str = "", args: Sequence[str] = ()
) -> DataFrame:
    """A report link per registry host."""
    return labels.report_urls(_registry(spark, source), path, first_arg, args)


# --- data quality and log reports ---------------------------------------------


def unmapped_status_codes(spark: SparkSession, source: str) -> DataFrame:
    """Codes used in the logs that no lookup of the tenant defines."""
    t = read_dialer_tables(spark, source)
    return quality.unmapped_status_codes(t.call_log, t.agent_log, t.system_statuses, t.campaign_statuses)


def duplicate_log_rows(spark: SparkSession, source: str) -> DataFrame:
    """Fully repeated log rows per log, tenant and day."""
    return quality.duplicate_log_rows(read_export(spark, source, "call_log"), read_export(spark, source, "agent_log"))


def duplicate_agent_names(spark: SparkSession, source: str) -> DataFrame:
    """Logins with more than one account row."""
    return quality.duplicate_agent_names(read_export(spark, source, "dialer_users"))


def unknown_agent_activity(spark: SparkSession, source: str) -> DataFrame:
    """Activity of logins without an account, per tenant, day and login."""
    return quality.unknown_agent_activity(
        read_export(spark, source, "agent_log"), read_export(spark, source, "dialer_users")
    )


def call_status_mix(spark: SparkSession, source: str) -> DataFrame:
    """Calls per tenant, day and status with their share of the day."""
    return reports.call_status_mix(read_export(spark, source, "call_log"))


def dialer_time_components(spark: SparkSession, source: str) -> DataFrame:
    """The five time sums per tenant, day and login."""
    return reports.dialer_time_components(read_export(spark, source, "agent_log"))


def approx_active_agents(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct logins and leads per tenant and day."""
    return reports.approx_active_agents(read_export(spark, source, "call_log"))


def wait_sec_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate wait-time percentiles per tenant and day."""
    return reports.wait_sec_quantiles(read_export(spark, source, "agent_log"))


def status_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Codes whose flags disagree between the system and campaign rows that define them."""
    return quality.status_code_conflicts(
        read_export(spark, source, "system_statuses"), read_export(spark, source, "campaign_statuses")
    )


def login_case_variants(spark: SparkSession, source: str) -> DataFrame:
    """Log logins that match an account only when case and trailing spaces are ignored."""
    return quality.login_case_variants(
        read_export(spark, source, "call_log"),
        read_export(spark, source, "agent_log"),
        read_export(spark, source, "dialer_users"),
    )


def agent_week_trend(spark: SparkSession, source: str, day: Day = None, days: int = 28) -> DataFrame:
    """Weekly scorecard totals per agent with week-over-week change."""
    rows = scorecard.agent_scorecard(read_dialer_tables(spark, source), as_date(day), days)
    return reports.agent_week_trend(rows)


def campaign_daily_mix(spark: SparkSession, source: str) -> DataFrame:
    """Calls, drops and bookings per tenant, day and campaign."""
    return reports.campaign_daily_mix(read_dialer_tables(spark, source))


def hourly_call_volume(spark: SparkSession, source: str) -> DataFrame:
    """Calls and dropped calls per tenant and hour, over all days."""
    return reports.hourly_call_volume(read_export(spark, source, "call_log"))


# --- accounts over time, staffing and dialling limits ---------------------------


def scorecard_dated_names(spark: SparkSession, source: str, day: Day = None, days: int = 1) -> DataFrame:
    """Scorecard rows with the agent names in force on each day."""
    history = account_history.account_history(read_export(spark, source, "account_changes"))
    return account_history.scorecard_dated_names(read_dialer_tables(spark, source), history, as_date(day), days)


def agent_shifts(spark: SparkSession, source: str, gap_hours: float = 4) -> DataFrame:
    """Working shifts of every agent, also across midnight."""
    return staffing.agent_shifts(read_export(spark, source, "agent_log"), dt.timedelta(hours=gap_hours))


def call_volume_forecast(spark: SparkSession, source: str, day: Day = None) -> DataFrame:
    """Expected calls per tenant and hour for the week from ``day``."""
    return staffing.call_volume_forecast(read_export(spark, source, "call_log"), as_date(day))


def drop_rate_compliance(spark: SparkSession, source: str, days: int = 7, limit: float = 0.03) -> DataFrame:
    """Dropped share of answered calls per campaign over a moving window, against a limit."""
    calls, codes = read_export(spark, source, "call_log"), read_export(spark, source, "system_statuses")
    return compliance.drop_rate_compliance(calls, codes, days, limit)


def repeat_dial_breaches(spark: SparkSession, source: str, cap: int) -> DataFrame:
    """Numbers that a tenant called more than ``cap`` times within seven days."""
    return compliance.repeat_dial_breaches(read_export(spark, source, "call_log"), cap)


def peak_concurrent_agents(spark: SparkSession, source: str) -> DataFrame:
    """Most agents at work at one moment, per tenant and hour."""
    return staffing.peak_concurrent_agents(read_export(spark, source, "agent_log"))


def fair_agent_comparison(spark: SparkSession, source: str, day: Day = None, days: int = 28) -> DataFrame:
    """Bookings per agent beside those expected from the agent's campaigns and hours."""
    lookups = [read_export(spark, source, name) for name in ("system_statuses", "campaign_statuses")]
    return reports.fair_agent_comparison(read_export(spark, source, "agent_log"), *lookups, as_date(day), days)
