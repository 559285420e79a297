"""Day windows over the event logs.

A log row belongs to day ``d`` when ``d 00:00 <= time < d+1 00:00``. The
half-open bound keeps events in the last second (``23:59:59.5``) and never
counts the next midnight twice. Late rows count on the day of their own time,
wherever they sit in the file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialmetrics.functions.dates import as_date, in_days


def day_window(df: DataFrame, ts_col: str, day: dt.date | str | None, days: int = 1) -> DataFrame:
    """Rows of ``days`` calendar days from ``day``, stamped with ``log_date``.

    ``day=None`` keeps every row with a time (all days). The filter is a plain
    range on the raw column, so it is pushed into the scan. A staged log that
    already carries its ``log_date`` partition column is also filtered on it,
    which skips the folders of other days without opening them.
    """
    ts = F.col(ts_col)
    if day is None:
        kept = df.where(ts.isNotNull())
    else:
        kept = df.where(in_days(ts, day, days))
        if "log_date" in df.columns:
            first = as_date(day)
            kept = kept.where(
                (F.col("log_date") >= F.lit(first)) & (F.col("log_date") < F.lit(first + dt.timedelta(days=days)))
            )
    return kept.withColumn("log_date", F.to_date(ts))


def status_filter(df: DataFrame, code: str, status_col: str = "status") -> DataFrame:
    """Rows whose status equals ``code`` exactly; a NULL status never matches."""
    return df.where(F.col(status_col) == F.lit(code))
