"""Centroid clustering of vectors, with distances read from lookup tables.

Components are whole numbers, and a block of vectors holds few different ones
per dimension. So each round tabulates the squared difference between every
value that occurs in a dimension and every centroid once; a vector's distances
are then sums of table entries. All arithmetic is exact: results depend on
neither the partitioning nor the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, IntegerType, StructField, StructType

from dialmetrics.llm.common import free_name, saved
from dialmetrics.llm.vector_blocks import cell_totals, means, numbers, packed, whole_vectors


def _indexed(width: int):
    """Blocks with their components replaced by places among the values of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = numbers(batch.column(1)[i], np.int32, -1, width)
                values, places = zip(*(np.unique(column, return_inverse=True) for column in codes.T))
                sizes = np.array([len(v) for v in values], dtype=np.int32)
                cells = [np.concatenate(values), sizes, np.stack(places).astype(np.uint16)]  # a block has fewer than 2**16 vectors
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), *[pa.array([c.tobytes()], pa.binary()) for c in cells]],
                    ["rows", "values", "sizes", "places"],
                )

    return run


def _nearest(batch: pa.RecordBatch, i: int, centroids: np.ndarray):
    """A block's nearest centroids, the squared distances to them, and its values and places by dimension."""
    sizes = numbers(batch.column("sizes")[i], np.int32, -1)
    values = np.split(numbers(batch.column("values")[i], np.int32, -1).astype(np.int64), np.cumsum(sizes)[:-1])
    places = numbers(batch.column("places")[i], np.uint16, len(sizes), -1)
    far = np.zeros((places.shape[1], len(centroids)), dtype=np.int64)
    for occurring, place, middle in zip(values, places, centroids.T):
        table = (occurring[:, None] - middle) ** 2
        far += table[place]
    near = far.argmin(axis=1)  # the first of equals
    return near, far[np.arange(len(far)), near], values, places


def _totals(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                near, _, values, places = _nearest(batch, i, centroids)
                counts += np.bincount(near, minlength=len(counts))
                for d, (occurring, place) in enumerate(zip(values, places)):
                    np.add.at(sums[:, d], near, occurring[place])
        yield cell_totals(sums, counts)

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                near, far, _, _ = _nearest(batch, i, centroids)
                rows = batch.column("rows").slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(near, pa.int32()), pa.array(far)], ["row", "cluster", "distance"]
                )

    return run


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: float = 1024.0, seed: int = 3,
    vec_id: str = "vec_id", vector: str = "embedding", into: str = "cluster",
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's nearest of ``clusters`` centroids, and the centroids.

    Components become ``floor(scale * x)``. Centroids start as the vectors
    with the least SHA-256 of ``seed:vec_id``, rows without an id last, equal
    ids by their components. Each round moves them to the floor of their
    vectors' mean; one without vectors stays. Ties go to the first centroid.

    The table has the columns of ``vectors`` but the vector, and a struct
    ``into``: ``cluster``, the squared ``distance``, ``cluster_inertia`` and
    ``inertia``, the sums of distances over the cluster and over all. A column
    already called ``into`` is replaced. Left out are vectors that are null,
    have another length, or hold null, non-finite or huge components (2**27
    and more once scaled). Repeated rows count as often as they occur. With
    fewer vectors than ``clusters`` there are as many centroids as vectors.
    """
    base = vectors if into.lower() in (vec_id.lower(), vector.lower()) else vectors.drop(into)
    whole = whole_vectors(base, vector, width, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(vec_id).cast("string")), 256)
    first = whole.select(F.col(vector).alias("v"), key.alias("k")).orderBy(F.asc_nulls_last("k"), "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], dtype=np.int64).reshape(-1, width)

    blocks = packed(whole, vector, width)
    schema = StructType([blocks.schema["rows"]]).add("values", "binary").add("sizes", "binary").add("places", "binary")
    blocks = saved(blocks.mapInArrow(_indexed(width), schema), "vector-places")
    for _ in range(rounds if len(centroids) else 0):
        moved = means(blocks.mapInArrow(_totals(centroids), "cell long, total long, n long"), centroids)
        if (moved == centroids).all():
            break  # no later round changes anything
        centroids = moved

    one = StructType([StructField("row", blocks.schema["rows"].dataType.elementType)])
    result = StructType(one.fields + [StructField("cluster", IntegerType()), StructField("distance", LongType())])
    near = saved(blocks.mapInArrow(_assigned(centroids), result), "vector-clusters")
    sums = near.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()  # a row per centroid
    inertia = {r.cluster: r.s for r in sums}
    own = F.get(F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(max(len(centroids), 1))]), F.col("cluster"))
    made = F.struct("cluster", "distance", own.alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"))
    held = free_name(base, "_made")
    return near.select("row.*", made.alias(held)).withColumnRenamed(held, into), centroids
