"""Day windows, date parsing and report labels as Spark column expressions.

Log times are wall-clock ``timestamp_ntz`` values of the tenant's dialer, so
every bound here is a zone-less literal: no session time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Daily worksheet title, e.g. ``05-Mar-2024``.
SHEET_FORMAT = "dd-MMM-yyyy"
#: Month part of a report book title, e.g. ``Mar-2024``.
BOOK_MONTH_FORMAT = "MMM-yyyy"

_YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_SHEET_TEXT = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"


def as_date(day: dt.date | str | None) -> dt.date:
    """Resolve a day argument; ``None`` means yesterday on the local clock."""
    if day is None:
        return dt.date.today() - dt.timedelta(days=1)
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def days_of(day: dt.date | str, days: int = 1) -> list[dt.date]:
    """The ``days`` consecutive dates starting at ``day``."""
    first = as_date(day)
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    return [first + dt.timedelta(days=i) for i in range(days)]


def month_days(month: str) -> tuple[dt.date, int]:
    """First day and length of a ``YYYY-MM`` month."""
    first = dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, (nxt - first).days


def ntz(moment: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def hour_start(ts: Column) -> Column:
    """The zone-less start of the hour of ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def in_days(ts: Column, day: dt.date | str, days: int = 1) -> Column:
    """``day 00:00 <= ts < day+days 00:00``: half-open calendar days.

    The bounds fold to literals, so the predicate reaches Parquet and JDBC
    scans. A NULL time is never inside.
    """
    first = as_date(day)
    end = first + dt.timedelta(days=days)
    return (ts >= ntz(first)) & (ts < ntz(end))


def parse_ymd(text: Column) -> Column:
    """Date of a whole ``YYYY-M-D`` text (1- or 2-digit month and day); NULL otherwise."""
    return F.when(text.rlike(_YMD_TEXT), F.try_to_date(text, "yyyy-M-d"))


def parse_sheet_title(text: Column) -> Column:
    """Date of a whole ``D-Mon-YYYY`` title, month abbreviation in any case; NULL otherwise."""
    return F.when(text.rlike(_SHEET_TEXT), F.try_to_date(text, "d-MMM-yyyy"))


def sheet_label(day: Column) -> Column:
    """Daily worksheet label of a date, e.g. ``29-Feb-2024``."""
    return F.date_format(day, SHEET_FORMAT)


def book_title(day: Column, title: str) -> Column:
    """Monthly book title for the month of a date, e.g. ``Agents Feb-2024``."""
    return F.concat(F.lit(f"{title} "), F.date_format(day, BOOK_MONTH_FORMAT))
