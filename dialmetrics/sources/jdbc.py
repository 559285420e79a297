"""Reading tenants' dialer databases over JDBC.

Each tenant's dialer keeps its own database with the same layout. A read of
one table for one tenant pushes the day range into the database's WHERE
clause and can split the range over several connections. Times are read as
the database's zone-less values: the session and JVM time zones must agree,
and the column is turned back into ``timestamp_ntz`` after the read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmetrics import schemas
from dialmetrics.functions.dates import as_date

#: Time column of each log table, used for the day filter and partitioning.
TIME_COLUMN = {"call_log": "call_date", "agent_log": "event_time"}


def day_query(table: str, ts_col: str, day: dt.date, days: int = 1) -> str:
    """A subquery selecting ``days`` calendar days of ``table``, half-open bounds."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=days)
    return (
        f"(SELECT * FROM {table} WHERE {ts_col} >= TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}'"
        f" AND {ts_col} < TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}') day_rows"
    )


def jdbc_day_reader(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    day: dt.date | str | None,
    options: Mapping[str, str] | None = None,
    partitions: int = 1,
):
    """A configured JDBC reader for one day of a log table (not yet loaded)."""
    day = as_date(day)
    ts_col = TIME_COLUMN[name]
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", day_query(table, ts_col, day))
        .option("fetchsize", "10000")
    )
    if partitions > 1:
        start = dt.datetime.combine(day, dt.time())
        reader = (
            reader.option("partitionColumn", ts_col)
            .option("lowerBound", f"{start:%Y-%m-%d %H:%M:%S}")
            .option("upperBound", f"{start + dt.timedelta(days=1):%Y-%m-%d %H:%M:%S}")
            .option("numPartitions", str(partitions))
        )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def tenant_day_extract(
    spark: SparkSession,
    tenant: str,
    url: str,
    day: dt.date | str | None = None,
    table: str = "call_log",
    name: str = "call_log",
    options: Mapping[str, str] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """One tenant's log rows of one day from its database, tagged with the tenant.

    The day filter runs in the database. ``user`` becomes ``agent_id`` and
    the time column is zone-less again. An unreachable database fails here,
    at ``load()``, for this tenant only.
    """
    raw = jdbc_day_reader(spark, url, table, name, day, options, partitions).load()
    return conform_extract(raw, tenant, name)


def conform_extract(raw: DataFrame, tenant: str, name: str) -> DataFrame:
    """A tenant's raw table rows in the declared layout: tenant column, declared types, ``agent_id``.

    The time column arrives as a session-zone ``timestamp`` and is cast back
    to the zone-less wall clock it was stored as.
    """
    ts_col = TIME_COLUMN[name]
    cols = []
    for field in schemas.RAW_TABLES[name].fields:
        if field.name == "call_center":
            cols.append(F.lit(tenant).alias("call_center"))
        elif field.name == ts_col:
            cols.append(F.col(ts_col).cast("timestamp_ntz").alias(ts_col))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias("agent_id" if field.name == "user" else field.name))
    return raw.select(*cols)


def tenant_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    day: dt.date | str | None = None,
    table: str = "call_log",
    name: str = "call_log",
    options: Mapping[str, str] | None = None,
) -> tuple[DataFrame | None, dict[str, str]]:
    """Union of one day of a log table over many tenants' databases; returns ``(rows, failed)``.

    ``sources`` maps each active tenant to its JDBC URL. A tenant whose
    database cannot be reached is skipped and reported in ``failed`` with the
    source's error, and the others load as usual. Very many tenants make a very wide plan: stage them
    in batches to Parquet partitioned by tenant instead.
    """
    parts, failed = [], {}
    for tenant, url in sources.items():
        try:
            parts.append(tenant_day_extract(spark, tenant, url, day, table, name, options))
        except Exception as err:
            failed[tenant] = str(err)
    rows = None
    for part in parts:
        rows = part if rows is None else rows.unionByName(part)
    return rows, failed


def stage_tenant_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    target: str,
    day: dt.date | str | None = None,
    table: str = "call_log",
    name: str = "call_log",
    options: Mapping[str, str] | None = None,
    tenants_per_batch: int = 50,
    extract=tenant_day_extract,
) -> dict[str, str]:
    """Copy one day of a log table from many tenants' databases into ``target``, in batches.

    Each batch unions a bounded number of tenant reads, so no plan grows with
    the number of tenants, and writes them partitioned by ``call_center`` and
    ``log_date`` with dynamic partition overwrite: re-running a day replaces
    its tenant-day folders instead of adding to them. Unreachable tenants are
    skipped and returned with their errors; the others are staged.
    ``extract`` reads one tenant-day (by default over JDBC).
    """
    day = as_date(day)
    ts_col = TIME_COLUMN[name]
    tenants = list(sources)
    failed: dict[str, str] = {}
    for start in range(0, len(tenants), tenants_per_batch):
        rows = None
        for tenant in tenants[start : start + tenants_per_batch]:
            try:
                part = extract(spark, tenant, sources[tenant], day, table, name, options)
            except Exception as err:
                failed[tenant] = str(err)
                continue
            rows = part if rows is None else rows.unionByName(part)
        if rows is None:
            continue
        rows.withColumn("log_date", F.to_date(ts_col)).write.partitionBy("call_center", "log_date").mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").parquet(f"{target.rstrip('/')}/{name}")
    return failed


def tenant_table(
    spark: SparkSession, url: str, name: str, day: dt.date | str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """One table of a tenant's database: a log's rows of one day, or a whole lookup."""
    if name in TIME_COLUMN:
        return jdbc_day_reader(spark, url, name, name, day, options).load()
    return spark.read.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", name).load()
