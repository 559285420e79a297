"""Blocks of whole-number vectors, as the grouping operators read them.

A block is one row: the other columns of its vectors as an array of structs,
and their components as one packed array. Vectors stay in the task that read
them, so packing needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from dialmetrics.llm.common import slices

#: Vectors in a block, at most.
BLOCK = 4096
#: Scaled components stay below this, so that sums of squares fit 64 bits.
MOST = 2**27


def whole_vectors(vectors: DataFrame, vector: str, width: int, scale: float) -> DataFrame:
    """``vectors`` with ``floor(scale * x)`` for each component.

    Only vectors of ``width`` components are kept, all of them finite numbers
    that stay below :data:`MOST` once scaled.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * F.lit(float(scale))) < MOST))
    usable = F.coalesce((F.size(vector) == width) & fits, F.lit(False))
    return vectors.where(usable).withColumn(vector, scaled.cast("array<int>"))


def packed(vectors: DataFrame, vector: str, width: int) -> DataFrame:
    """Blocks ``rows`` (array of structs) and ``codes`` (32-bit components, vector by vector)."""
    others = [c for c in vectors.columns if c.lower() != vector.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            if batch.num_rows:
                rows = pa.StructArray.from_arrays(batch.columns[:-1], others)
                held = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                codes = np.ascontiguousarray(batch.columns[-1].flatten().to_numpy(zero_copy_only=False), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([held, pa.array([codes.tobytes()], pa.binary())], ["rows", "codes"])

    ordered = vectors.select(*others, vector)
    one = StructType(ordered.schema.fields[:-1])
    schema = StructType([StructField("rows", ArrayType(one)), StructField("codes", BinaryType())])
    return ordered.mapInArrow(run, schema)


def numbers(cell: pa.Scalar, kind: type, *shape: int) -> np.ndarray:
    """A packed array of a block."""
    return np.frombuffer(cell.as_buffer(), dtype=kind).reshape(shape)


def cell_totals(sums: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """What one task adds to :func:`means`: a row per component of every group that has vectors."""
    used = np.flatnonzero(np.repeat(counts > 0, sums.shape[1]))
    columns = [used, sums.reshape(-1)[used], np.repeat(counts, sums.shape[1])[used]]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "total", "n"])


def means(totals: DataFrame, before: np.ndarray) -> np.ndarray:
    """The exact ``floor(sum / count)`` of every component; groups without vectors keep ``before``.

    ``totals`` has the rows of :func:`cell_totals` from all tasks. What
    reaches the driver is as large as ``before``.
    """
    summed = totals.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n"))
    after = before.copy()
    for cell, total, n in summed.collect():
        after.reshape(-1)[cell] = int(total) // n
    return after
