"""Staging raw exports into tables partitioned by tenant and day, and read-time validation.

Staged logs are Parquet partitioned by ``call_center`` then ``log_date``, so
jobs that read one tenant or one day list only its folders. Rows are written
as they are (repeats kept, nothing trimmed), with ``user`` renamed
``agent_id``; any result computed on the staged tables equals the result on
the raw exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dialmetrics import schemas
from dialmetrics.operators.quality import split_quarantine
from dialmetrics.sources.tables import DialerTables, read_export

#: Logs to stage: table, time column and a column that spreads a hot tenant-day over tasks.
STAGED_LOGS = (
    ("call_log", "call_date", "uniqueid"),
    ("agent_log", "event_time", "agent_log_id"),
)
STAGED_LOOKUPS = ("dialer_users", "system_statuses", "campaign_statuses")


def staged_schema(name: str) -> StructType:
    """Schema of a staged table: ``user`` renamed ``agent_id``, logs with ``log_date`` last."""
    fields = [
        StructField("agent_id" if f.name == "user" else f.name, f.dataType, True) for f in schemas.RAW_TABLES[name]
    ]
    if name in {log for log, _, _ in STAGED_LOGS}:
        fields.append(StructField("log_date", DateType(), True))
    return StructType(fields)


def stage_log(df: DataFrame, ts_col: str, spread_col: str) -> DataFrame:
    """A raw log with ``agent_id`` and ``log_date``, range-partitioned for the partitioned write.

    Range partitioning on tenant, day, a near-unique column and the row's
    position splits even a tenant-day, or a group of exact copies, holding a
    third of all rows across tasks, while each task still writes files for
    only a few partition folders. The position is stable for a given input,
    so a retried task sends the same rows to the same ranges.
    """
    staged = df.withColumnRenamed("user", "agent_id").withColumn("log_date", F.to_date(ts_col))
    positioned = staged.withColumn("_row", F.monotonically_increasing_id())
    return positioned.repartitionByRange("call_center", "log_date", spread_col, "_row").drop("_row")


def stage_exports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Stage both logs (partitioned) and the three lookups (unpartitioned) under ``target``.

    Returns the staged activity log read back.
    """
    out = target.rstrip("/")
    for name, ts_col, spread in STAGED_LOGS:
        stage_log(read_export(spark, source, name), ts_col, spread).write.partitionBy(
            "call_center", "log_date"
        ).mode("errorifexists").parquet(f"{out}/{name}")
    for name in STAGED_LOOKUPS:
        read_export(spark, source, name).withColumnRenamed("user", "agent_id").write.mode("errorifexists").parquet(
            f"{out}/{name}"
        )
    return read_staged(spark, target, "agent_log")


def read_staged(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a staged table with its declared types, columns in staged order.

    Partition values come back with their declared types; a tenant named
    ``''`` is stored as Spark's default partition and read back as ``''``
    (tenant names are never NULL in the logs).
    """
    schema = staged_schema(name)
    df = spark.read.schema(schema).option("basePath", f"{target.rstrip('/')}/{name}").parquet(
        f"{target.rstrip('/')}/{name}"
    )
    if "log_date" in schema.fieldNames():
        df = df.withColumn("call_center", F.coalesce(F.col("call_center"), F.lit("")))
    return df.select(*schema.fieldNames())


def validate_activity(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Split the activity log into ``passed`` and ``quarantine`` tables under ``target``.

    Each row lands in exactly one of them; quarantined rows carry the first
    reason that applies. Returns the quarantine read back.
    """
    passed, quarantined = split_quarantine(read_export(spark, source, "agent_log"))
    out = target.rstrip("/")
    passed.write.mode("errorifexists").parquet(f"{out}/passed")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    schema = StructType(list(schemas.AGENT_LOG.fields)).add("reason", "string")
    return spark.read.schema(schema).parquet(f"{out}/quarantine")


def read_staged_tables(spark: SparkSession, target: str) -> DialerTables:
    """The five dialer tables from a staged folder, in the layout the operators read.

    Logins are named ``user`` again and the staged logs keep their
    ``log_date`` partition column, so day windows prune whole day folders
    (see :func:`dialmetrics.operators.windows.day_window`) and tenant filters
    prune tenant folders.
    """
    def table(name: str) -> DataFrame:
        return read_staged(spark, target, name).withColumnRenamed("agent_id", "user")

    return DialerTables(
        call_log=table("call_log"),
        agent_log=table("agent_log"),
        dialer_users=table("dialer_users"),
        system_statuses=table("system_statuses"),
        campaign_statuses=table("campaign_statuses"),
    )
