"""Exact search for the largest inner products, pruned by a table of distances to pivots.

Distances to the pivots are computed once and stored: each query's own, and
for every run of neighbouring vectors the least and greatest per pivot.
Adding one component that fills every vector up to the greatest length turns
the largest inner product into the smallest distance. The triangle inequality
over many pivots then bounds what a run of vectors can reach. Runs are
evaluated in the order of their bounds, until no bound reaches a query's k-th
best score; so nothing that belongs to a result is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialmetrics.llm.common import saved, slices

#: Vectors that distances are tabled for.
PIVOTS = 64
#: Vectors in a block; a block of queries meets every block of candidates.
BLOCK = 4096
#: Neighbouring vectors that share one bound.
RUN = 64


def _codes(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """``(vec_id, is_query, code, norm)`` of the vectors without missing or non-finite components."""
    for batch in slices(batches):
        ids, asks, codes, norms = [], [], [], []
        for vec_id, asked, vector in zip(*(c.to_pylist() for c in batch.columns)):
            if vec_id is None or vector is None or None in vector:
                continue
            code = np.floor(scale * np.array(vector, dtype=np.float64))
            if np.isfinite(code).all():
                ids.append(vec_id)
                asks.append(bool(asked))
                codes.append(code.tobytes())
                norms.append(float(code @ code))
        columns = [pa.array(ids, pa.int64()), pa.array(asks, pa.bool_()), pa.array(codes, pa.binary()), pa.array(norms, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "is_query", "code", "norm"])


def _matrix(codes: list[bytes], width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(codes), width))
    for row, code in zip(out, codes):
        row[: len(code) // 8] = np.frombuffer(code)
    return out


def _distances(vectors: np.ndarray, norms: np.ndarray, pivots: np.ndarray, filled: float, full: bool) -> np.ndarray:
    """Distances to the pivots once vectors are filled up to the squared length ``filled``; queries aren't filled."""
    pivot_norms = (pivots**2).sum(axis=1)
    square = norms[:, None] + pivot_norms - 2 * vectors @ pivots.T
    own = np.sqrt(np.maximum(filled - norms, 0)) if full else np.zeros(len(vectors))
    return np.sqrt(np.maximum(square + (own[:, None] - np.sqrt(np.maximum(filled - pivot_norms, 0))) ** 2, 0))


def _nearest(pivots: np.ndarray, filled: float):
    """Vectors with their nearest pivot and the distance to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            vectors = _matrix(batch.column("code").to_pylist(), pivots.shape[1])
            far = _distances(vectors, batch.column("norm").to_numpy(), pivots, filled, True)
            least = far.argmin(axis=1) if len(far) else np.zeros(0, dtype=np.int64)
            near = far[np.arange(len(far)), least]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(least.astype(np.int32)), pa.array(near)], [*batch.schema.names, "pivot", "distance"]
            )

    return run


def _blocks(pivots: np.ndarray, filled: float, queries: bool):
    """Blocks ``(ids, codes, far)`` of consecutive vectors, as packed arrays.

    ``far`` is the pivot table: the distances of each query, or the least and
    greatest distances within each run of candidates.
    """

    def packed(ids: list[int], codes: list[bytes]) -> pa.RecordBatch:
        vectors = _matrix(codes, pivots.shape[1])
        far = _distances(vectors, (vectors**2).sum(axis=1), pivots, filled, not queries)
        if not queries:
            starts = np.arange(0, len(ids), RUN)
            far = np.stack([np.minimum.reduceat(far, starts), np.maximum.reduceat(far, starts)])
        cells = np.array(ids, dtype=np.int64), vectors, far
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in cells], ["ids", "codes", "far"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes = [], []
        for batch in slices(batches):
            ids += batch.column(0).to_pylist()
            codes += batch.column(1).to_pylist()
            while len(ids) >= BLOCK:
                yield packed(ids[:BLOCK], codes[:BLOCK])
                ids, codes = ids[BLOCK:], codes[BLOCK:]
        if ids:
            yield packed(ids, codes)

    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the ``k`` highest scores with their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search_pair(q_ids, queries, q_far, ids, vectors, ranges, pivots, pivot_ids, filled: float, k: int):
    """Each query's best candidates within one block, by runs in the order of their bounds.

    ``q_far`` and ``ranges`` are the stored pivot tables of the two blocks.
    """
    q_norms = (queries**2).sum(axis=1)
    starts, (low, high) = np.arange(0, len(ids), RUN), ranges
    bound = np.full((len(queries), len(starts)), -np.inf)
    for p in range(len(pivots)):  # the greatest lower bound of the distance over all pivots
        d = q_far[:, p : p + 1]
        np.maximum(bound, np.maximum(d - high[:, p], low[:, p] - d), out=bound)
    most = (q_norms[:, None] + filled - np.maximum(bound, 0) ** 2) / 2
    most += 1e-9 * (q_norms[:, None] + filled) + 1e-6  # rounding never lowers a bound

    # the pivots are candidates too: their k-th best score is the least that counts
    sure = queries @ pivots.T
    sure[q_ids[:, None] == pivot_ids] = -np.inf
    floor = np.sort(sure, axis=1)[:, -k] if len(pivots) >= k else np.full(len(queries), -np.inf)
    best, best_ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    for run in np.argsort(-most.max(axis=0)):
        open_ = np.flatnonzero(most[:, run] >= np.maximum(floor, best[:, -1]))
        if not len(open_):
            continue
        part = slice(starts[run], starts[run] + RUN)
        scores = queries[open_] @ vectors[part].T
        scores[q_ids[open_, None] == ids[part]] = -np.inf
        both = np.concatenate([best[open_], scores], axis=1)
        names = np.concatenate([best_ids[open_], np.broadcast_to(ids[part], scores.shape)], axis=1)
        best[open_], best_ids[open_] = _best(both, names, k)
    kept = np.isfinite(best) & (best >= floor[:, None])
    rows, places = np.nonzero(kept)
    return rows, best_ids[rows, places], best[rows, places]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: float = 256.0,
) -> DataFrame:
    """Every query's ``k`` highest inner products: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Components become ``floor(scale * x)``, so scores are whole numbers. The
    rows where ``is_query`` holds are searched for among all rows with another
    id; ties go to the smaller id. Rows without an id, and vectors that are
    null or hold null or non-finite components, take no part. A repeated row is
    a candidate, and a query, as often as it occurs. Shorter vectors count as
    ending in zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long"), is_query, F.col(vector).cast("array<double>"))
    codes = saved(
        rows.mapInArrow(lambda b: _codes(b, scale), "vec_id long, is_query boolean, code binary, norm double"), "vectors"
    )
    filled, width, n = codes.agg(F.max("norm"), F.max(F.length("code")) / 8, F.count("*")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not n:
        return spark.createDataFrame([], schema)
    chosen = codes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vec_id", "code").collect()
    pivots, pivot_ids = _matrix([r.code for r in chosen], int(width)), np.array([r.vec_id for r in chosen])

    ordered = codes.mapInArrow(
        _nearest(pivots, filled), "vec_id long, is_query boolean, code binary, norm double, pivot int, distance double"
    )
    parts = max(1, min(n // BLOCK, 100_000))
    ordered = ordered.repartitionByRange(parts, "pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
    packed = "ids binary, codes binary, far binary"
    candidates = saved(ordered.select("vec_id", "code").mapInArrow(_blocks(pivots, filled, False), packed), "candidates")
    asked = codes.where("is_query").select("vec_id", "code").coalesce(max(1, min(parts // 50, 1000)))
    queries = saved(asked.mapInArrow(_blocks(pivots, filled, True), packed), "queries").select(
        F.xxhash64("ids", "codes").alias("block"), *[F.col(c).alias(f"q_{c}") for c in ("ids", "codes", "far")]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(cell: pa.Scalar, *shape: int) -> np.ndarray:
            return np.frombuffer(cell.as_buffer()).reshape(*shape)

        for batch in slices(batches):
            for i in range(batch.num_rows):
                ids, code, far, block, q_ids, q_code, q_far = (c[i] for c in batch.columns)
                q_ids, ids = (np.frombuffer(x.as_buffer(), dtype=np.int64) for x in (q_ids, ids))
                at, found, scores = _search_pair(
                    q_ids, table(q_code, -1, int(width)), table(q_far, -1, len(pivots)),
                    ids, table(code, -1, int(width)), table(far, 2, -1, len(pivots)), pivots, pivot_ids, filled, k,
                )
                columns = [np.full(len(at), block.as_py()), at, q_ids[at], found, scores.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "at", "query_id", "vec_id", "score"])

    # every block of the stated queries against every block of vectors
    found = candidates.crossJoin(queries).mapInArrow(search, "block long, at long, query_id long, vec_id long, score long")
    order = Window.partitionBy("block", "at", "query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
