"""The daily load straight from the tenants' own sources.

Every active tenant's logs and lookups are copied to the shared checkpoint
folder first, a batch of tenants at a time, then scored together. A tenant
whose source fails is left out with its error; the others load as usual.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmetrics import schemas
from dialmetrics.functions.dates import as_date, in_days
from dialmetrics.operators.tenants import active_tenant_names
from dialmetrics.plans.loads import daily_scorecard_load
from dialmetrics.session import scratch_path
from dialmetrics.sources.jdbc import TIME_COLUMN
from dialmetrics.sources.tables import DialerTables

SOURCE_TABLES = ("call_log", "agent_log", "dialer_users", "system_statuses", "campaign_statuses")

#: Batches of tenants copied side by side. Planning many small reads keeps one core busy, not the cluster.
BATCHES_AT_ONCE = 8

#: Reads one table of one tenant, without ``call_center``; raises when the source can't be reached.
#: It is told the day, so that a source can filter its logs before they travel.
#: Several threads call it at once.
Source = Callable[[str, str, dt.date], DataFrame]


def outcomes_path(history_path: str) -> str:
    """Where outcomes and errors per tenant are kept: a folder beside history."""
    return f"{history_path.rstrip('/')}_source_outcomes"


def _layout(name: str, day: dt.date) -> tuple[Column | None, list[Column]]:
    """The day filter of a table, if it is a log, and its columns but the tenant's in their declared types."""
    fields = [f for f in schemas.RAW_TABLES[name].fields if f.name != "call_center"]
    of_day = in_days(F.col(TIME_COLUMN[name]).cast("timestamp_ntz"), day) if name in TIME_COLUMN else None
    return of_day, [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]


def _union(parts: list[DataFrame]) -> DataFrame:
    """The rows of all parts, joined in halves: a chain would be analysed again from its start for every part."""
    half = len(parts) // 2
    return _union(parts[:half]).union(_union(parts[half:])) if half else parts[0]


def _message(err: Exception) -> str:
    return str(err).strip() or type(err).__name__


def _stage(spark: SparkSession, read: Source, tenants: list[str], day: dt.date) -> tuple[list[str], dict[str, str]]:
    """Copy all tables of some tenants; returns the folders that hold them and the errors of those that failed.

    When a copy breaks off, its folder is left out and the tenants are tried
    one by one, so only the one at fault is lost.
    """
    layouts = {name: _layout(name, day) for name in SOURCE_TABLES}

    def rows_of(tenant: str, name: str) -> DataFrame:
        of_day, columns = layouts[name]
        rows = read(tenant, name, day)
        return (rows if of_day is None else rows.where(of_day)).select(F.lit(tenant).alias("call_center"), *columns)

    parts: dict[str, list[DataFrame]] = {}
    failed = {}
    for tenant in tenants:
        try:
            parts[tenant] = [rows_of(tenant, name) for name in SOURCE_TABLES]
        except Exception as err:  # whatever the source raises is the tenant's outcome
            failed[tenant] = _message(err)
    if not parts:
        return [], failed
    folder = scratch_path(spark, "tenant-sources")
    try:
        for name, *rows in zip(SOURCE_TABLES, *parts.values(), strict=True):
            # a task per core, not one per tenant: tenants' days are small
            _union(rows).coalesce(spark.sparkContext.defaultParallelism).write.parquet(f"{folder}/{name}")
    except Exception as err:
        if len(parts) == 1:
            return [], failed | {tenant: _message(err) for tenant in parts}
        retried = [_stage(spark, read, [tenant], day) for tenant in parts]
        return [f for folders, _ in retried for f in folders], reduce(dict.__or__, [e for _, e in retried], failed)
    return [folder], failed


def tenant_source_load(
    spark: SparkSession,
    registry: DataFrame,
    read: Source,
    history_path: str,
    day: dt.date | str | None = None,
    tenants_per_batch: int = 50,
) -> DataFrame:
    """Load one day of every active tenant from its own source; returns one outcome per tenant.

    ``read`` gives a table of a tenant, for instance
    :func:`dialmetrics.sources.jdbc.tenant_table` with the tenant's address.
    Columns: ``call_center``, ``outcome`` (``loaded``, ``empty`` or
    ``failed``), ``row_count`` and the source's ``error``. The same rows are
    kept beside history, see :func:`outcomes_path`; running a day again
    replaces those of that day.
    """
    day = as_date(day)
    tenants = sorted(r.call_center for r in active_tenant_names(registry).collect())
    folders: list[str] = []
    errors: dict[str, str] = {}
    batches = [tenants[at : at + tenants_per_batch] for at in range(0, len(tenants), tenants_per_batch)]
    with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
        stage = inheritable_thread_target(spark)(lambda batch: _stage(spark, read, batch, day))
        for staged, failed in pool.map(stage, batches):
            folders += staged
            errors |= failed

    def table(name: str) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], schemas.RAW_TABLES[name])
        return spark.read.schema(schemas.RAW_TABLES[name]).parquet(*[f"{folder}/{name}" for folder in folders])

    sources = DialerTables(*[table(name) for name in SOURCE_TABLES])
    _, audit = daily_scorecard_load(spark, sources, registry, history_path, day, failed=errors)
    messages = spark.createDataFrame(list(errors.items()), "call_center string, error string")
    outcomes = audit.where(F.col("outcome") != "excluded").join(messages, "call_center", "left")
    kept = outcomes.withColumn("log_date", F.lit(day)).write.partitionBy("log_date").mode("overwrite")
    kept.option("partitionOverwriteMode", "dynamic").parquet(outcomes_path(history_path))
    return outcomes
