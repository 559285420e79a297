"""Idempotent micro-batch output for stateful aggregations in update mode.

Each micro-batch's updated aggregates are written to their own folder with
overwrite, so a batch replayed after a restart replaces its earlier output
instead of adding to it. Every :data:`FAN`-th batch also writes the current
rows of the last :data:`FAN` batches as one folder, every ``FAN ** 2``-th those
of the last ``FAN ** 2``, and so on. Readers take the fewest folders that cover
all batches: their number grows with the logarithm of the number of batches.
Per key, the row of the highest batch is the aggregate's current value;
writers of sums over their own batch only pass :func:`summed` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmetrics.session import path_exists

#: Folders that are merged into one.
FAN = 8


def batch_path(path: str, batch_id: int, span: int = 1) -> str:
    """The folder with the output of the ``span`` micro-batches up to ``batch_id``."""
    return f"{path.rstrip('/')}/span={span}/batch_id={batch_id}"


def newest_batch(spark: SparkSession, path: str) -> int:
    """The number of the last micro-batch written under ``path``, or -1; batches are numbered without gaps from 0."""
    step = 1
    while path_exists(spark, batch_path(path, step - 1)):
        step *= 2
    last = -1
    while step:
        if path_exists(spark, batch_path(path, last + step)):
            last += step
        step //= 2
    return last


def covering_folders(path: str, last: int) -> list[str]:
    """The fewest folders that hold the output of all batches up to ``last``."""
    span = 1
    while span * FAN <= last + 1:
        span *= FAN
    folders, done = [], 0
    while done <= last:
        while done + span > last + 1:
            span //= FAN
        done += span
        folders.append(batch_path(path, done - 1, span))
    return folders


def _read(spark: SparkSession, path: str, folders: list[str], schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields)).add("span", "long").add("batch_id", "long")
    return spark.read.schema(full).option("basePath", path).parquet(*folders)


def newest(rows: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Per key the row of the highest batch."""
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def summed(rows: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Per key the sums over all batches; a sum without values stays NULL."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in schema.fieldNames() if c not in keys]).select(*schema.fieldNames())


#: How the rows of a key from several batches become one.
Merge = Callable[[DataFrame, StructType, Sequence[str]], DataFrame]


def write_batch(
    batch: DataFrame, batch_id: int, path: str, schema: StructType, keys: Sequence[str], group_by: str | None = None,
    merge: Merge = newest,
) -> None:
    """Write one micro-batch's updated rows, replacing a replay, and merge the batches that are due.

    ``schema`` lists the columns and ``keys`` those that identify a row. With
    ``group_by``, rows lie in a folder per value of that column (for example
    per day), so readers that need few values skip the rest. They are then dealt
    to a task per core by their keys; without it they are few and go to one file.
    """
    spark = batch.sparkSession
    tasks = spark.sparkContext.defaultParallelism if group_by else 1

    def write(rows: DataFrame, folder: str) -> None:
        # not coalesce(), which would also compute the rows in as few tasks
        writer = rows.repartition(tasks, *keys).write.mode("overwrite")
        (writer.partitionBy(group_by) if group_by else writer).option("partitionOverwriteMode", "static").parquet(folder)

    write(batch, batch_path(path, batch_id))
    span = 1
    while (batch_id + 1) % (span * FAN) == 0:
        parts = [batch_path(path, batch_id - i * span, span) for i in range(FAN)]
        span *= FAN
        write(merge(_read(spark, path, parts, schema), schema, keys), batch_path(path, batch_id, span))


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows of one micro-batch; none for a batch before the first."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return _read(spark, path, [batch_path(path, batch_id)], schema).select(*schema.fieldNames())


def latest_per_key(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], where: F.Column | None = None,
    merge: Merge = newest,
) -> DataFrame:
    """Current value per key: by default the row of the highest batch that updated it.

    Keys compare NULL equal to NULL, as in the aggregation that produced them.
    ``where`` filters rows before the aggregation; on a partition column it
    prunes folders.
    """
    last = newest_batch(spark, path)
    if last < 0:
        return spark.createDataFrame([], schema)
    rows = _read(spark, path, covering_folders(path, last), schema)
    return merge(rows if where is None else rows.where(where), schema, keys)
