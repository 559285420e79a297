"""The shared scorecard history table and the ways rows reach it.

History is Parquet partitioned by ``log_date`` then ``call_center``, so a
day's load touches only its own folders and readers prune by day and tenant.
Rows are never keyed in storage; each write mode states what happens to rows
already there:

* :func:`append_history` keeps everything (running a day twice doubles it);
* :func:`replace_history` replaces the written tenant-day partitions;
* :func:`upsert_history` merges by agent-day key;
* :func:`dedup_history` removes exact repeats in place;
* :func:`write_history_jdbc` inserts into a relational table.

Writes that read history and rewrite it cut the lineage first with
``checkpoint()`` into the session's shared checkpoint folder, because Spark
cannot overwrite files it is still reading.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmetrics.schemas import HISTORY_PARTITIONS, SCORECARD, SCORECARD_COLUMNS, SCORECARD_KEY
from dialmetrics.session import checkpoint_root, path_exists, session_conf

_JDBC_TYPES = {
    "total_calls": "int", "human_answered_calls": "int", "drop_calls": "int", "booked_calls": "int",
    "answering_machine_calls": "int", "adc_calls": "int", "average_wait_sec": "float",
    "total_dialer_time": "float",
}


def history_rows(rows: DataFrame) -> DataFrame:
    """Scorecard rows projected to the history columns, in history order and types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCORECARD.fields])


def _writer(rows: DataFrame):
    """Rows grouped by partition before writing, so each tenant-day lands in one file.

    A tenant-day holds one row per agent and name, so no group is large. The
    number of writer tasks is fixed at the cluster's default parallelism
    (one task per core) rather than left to adaptive coalescing, which would
    merge the small groups into one task that writes every tenant's file in
    turn.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return history_rows(rows).repartition(tasks, *HISTORY_PARTITIONS).write.partitionBy(*HISTORY_PARTITIONS)


def history_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` already holds a history table. Its folders, one per tenant and day, aren't listed for that."""
    return path_exists(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """History rows with the scorecard's columns and types; empty if nothing was written yet.

    Partition values are read with their declared types. A tenant named
    ``''`` is stored as Spark's default partition and read back as ``''``.
    Blank rows, which mark emptied tenant-days, have no counts and are left out.

    All folders are listed by one job with a task per core. By default Spark
    would run a job per day with a task per tenant, which takes longer than
    reading the rows once there are thousands of tenants.
    """
    if not history_exists(spark, path):
        return spark.createDataFrame([], SCORECARD)
    listing = "spark.sql.sources.parallelPartitionDiscovery"
    with session_conf(spark, {f"{listing}.threshold": "1", f"{listing}.parallelism": str(spark.sparkContext.defaultParallelism)}):
        df = spark.read.schema(SCORECARD).option("basePath", path).parquet(path)
    df = df.where(F.col("total_calls").isNotNull())
    return df.withColumn("call_center", F.coalesce(F.col("call_center"), F.lit(""))).select(*SCORECARD_COLUMNS)


def append_history(rows: DataFrame, path: str) -> None:
    """Append scorecard rows; earlier files and rows are kept as they are."""
    _writer(rows).mode("append").parquet(path)


def replace_history(rows: DataFrame, path: str) -> None:
    """Replace exactly the ``(log_date, call_center)`` partitions present in ``rows``.

    Dynamic partition overwrite: other days and tenants are not touched, and
    writing the same rows twice leaves the same history as once. A partition
    that receives no rows keeps its old rows.
    """
    _writer(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_tenant_days(spark: SparkSession, rows: DataFrame, path: str, tenant_days: DataFrame) -> None:
    """Make history hold exactly ``rows`` for every pair ``(call_center, log_date)`` in ``tenant_days``.

    One job does all of it by dynamic partition overwrite. A pair that held
    rows but now has none gets a blank row, which :func:`read_history` leaves
    out: Spark only overwrites partitions that receive a row. Files of other
    pairs are never rewritten, and a job that dies leaves all files whole.
    """
    checkpoint_root(spark)
    new = rows.select(*SCORECARD_COLUMNS).checkpoint()
    held = read_history(spark, path).select(*HISTORY_PARTITIONS).distinct()
    emptied = tenant_days.select(*HISTORY_PARTITIONS).distinct().join(held, HISTORY_PARTITIONS, "left_semi")
    emptied = emptied.join(new.select(*HISTORY_PARTITIONS).distinct(), HISTORY_PARTITIONS, "left_anti")
    replace_history(new.unionByName(emptied.checkpoint(), allowMissingColumns=True), path)


def write_history(spark: SparkSession, rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write scorecard rows to history in ``append``, ``replace``, ``upsert`` or ``dedup`` mode.

    ``dedup`` appends and then removes exact repeats from the whole table.
    """
    if mode == "append":
        append_history(rows, path)
    elif mode == "replace":
        replace_history(rows, path)
    elif mode == "upsert":
        upsert_history(spark, rows, path)
    elif mode == "dedup":
        append_history(rows, path)
        dedup_history(spark, path)
    else:
        raise ValueError(f"unknown history mode: {mode}")


def upsert_history(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Merge rows into history by ``(call_center, log_date, agent_id, full_name)``.

    Keys present in ``rows`` take the new values, new keys are inserted and
    other history rows are kept; NULL names compare equal. Only the tenant-day
    partitions that ``rows`` touch are rewritten. Returns the merged rows.
    """
    checkpoint_root(spark)
    incoming = rows.select(*SCORECARD_COLUMNS).checkpoint()
    touched = incoming.select(*HISTORY_PARTITIONS).distinct()
    old = read_history(spark, path).join(touched, HISTORY_PARTITIONS, "left_semi")
    keys = incoming.select(*[F.col(c).alias(f"new_{c}") for c in SCORECARD_KEY])
    same_key = None
    for c in SCORECARD_KEY:
        test = F.col(c).eqNullSafe(F.col(f"new_{c}"))
        same_key = test if same_key is None else same_key & test
    kept = old.join(keys, same_key, "left_anti")
    merged = kept.unionByName(incoming).checkpoint()
    replace_history(merged, path)
    return merged


def dedup_history(spark: SparkSession, path: str) -> DataFrame:
    """Leave one copy of each fully repeated history row (NULL equal to NULL).

    Only tenant-days that hold repeats are rewritten. They are found by row
    hashes; two different rows with one hash cost a needless rewrite, no row.
    Returns the history.
    """
    checkpoint_root(spark)
    rows = read_history(spark, path)
    hashes = rows.groupBy(*HISTORY_PARTITIONS, F.xxhash64(*SCORECARD_COLUMNS).alias("row_hash")).count()
    repeated = hashes.where("count > 1").select(*HISTORY_PARTITIONS).distinct()
    unique = rows.join(repeated, HISTORY_PARTITIONS, "left_semi").select(*SCORECARD_COLUMNS).distinct().checkpoint()
    replace_history(unique, path)
    return read_history(spark, path)


def jdbc_history_rows(rows: DataFrame) -> DataFrame:
    """Scorecard rows typed for a relational history table: 32-bit counts, single floats.

    Rows are hash-partitioned by tenant, so one writer task (one transaction)
    holds all rows of a tenant.
    """
    typed = rows.select(
        *[F.col(c).cast(_JDBC_TYPES[c]).alias(c) if c in _JDBC_TYPES else F.col(c) for c in SCORECARD_COLUMNS]
    )
    return typed.repartition("call_center")


def write_history_jdbc(rows: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Insert scorecard rows into a relational table, committing each tenant's rows together.

    The table's own id column is left to the database. Spark's JDBC writer
    commits once per partition, so the tenant partitioning above makes a
    failure leave each tenant with all or none of its rows.
    """
    writer = jdbc_history_rows(rows).write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.option("batchsize", "5000").mode("append").save()
