"""Vectors compressed to a few bytes: one codebook entry for each part of a vector.

Codebooks are trained by rounds of assignment and averaging. Between rounds
every part keeps a lower bound of its distance to each group of entries, with
the round in which the bound was measured. All earlier codebooks are kept too,
so a bound shrinks only by how far entries have moved on balance since its
round, not by the length of their way. A group is measured again only where
its bound doesn't rule it out; results are the same as without bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dialmetrics.llm.common import free_name, remove_own, saved, written_once
from dialmetrics.llm.vector_blocks import cell_totals, means, numbers, packed, whole_vectors
from dialmetrics.session import scratch_path

#: Groups of entries with a common bound, per codebook.
GROUPS = 8
STATE = ("near", "bounds", "stamps")


def _groups(entries: np.ndarray) -> list[np.ndarray]:
    """Entries that lie close together, by halving along the widest dimension."""
    parts = [np.arange(len(entries))]
    while len(parts) < GROUPS:
        halves = []
        for part in parts:
            widest = np.ptp(entries[part], axis=0).argmax()
            halves += np.array_split(part[np.argsort(entries[part, widest], kind="stable")], 2)
        if any(len(h) == 0 for h in halves):
            break
        parts = halves
    return [np.sort(p) for p in parts]


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances: in doubles while these hold every sum, else in whole numbers."""
    most = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * parts.shape[1] * float(most) ** 2 < 2**53 else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)


class _Books:
    """All codebooks so far: ``history[round][part]``, and the groups of each part's entries."""

    def __init__(self, first: np.ndarray):
        self.history = [first]
        self.groups = [_groups(entries) for entries in first]

    def drifts(self, part: int) -> np.ndarray:
        """By round and group, the longest net way of an entry from that round's codebook to the newest."""
        ways = [np.sqrt(((self.history[-1][part] - old[part]).astype(float) ** 2).sum(axis=1)) for old in self.history]
        return np.array([[way[g].max() for g in self.groups[part]] for way in ways]) * (1 + 1e-9)

    def assign(self, part: int, x: np.ndarray, near: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Update the nearest entries, bounds and stamps of one part of a block; returns the squared distances."""
        now, entries, drifts = len(self.history) - 1, self.history[-1][part], self.drifts(part)
        best = np.full(len(x), np.iinfo(np.int64).max)
        was = near.copy()
        near[:] = len(entries)

        def measure(g: int, rows: np.ndarray) -> None:
            members = self.groups[part][g]
            far = _squared(x[rows], entries[members])
            at = far.argmin(axis=1)
            least, entry = far[np.arange(len(rows)), at].astype(np.int64), members[at]
            closer = (least < best[rows]) | ((least == best[rows]) & (entry < near[rows]))
            best[rows[closer]], near[rows[closer]] = least[closer], entry[closer]
            bounds[rows, g], stamps[rows, g] = np.sqrt(least) * (1 - 1e-6), now

        home = np.zeros(len(entries), dtype=np.int64)  # each entry's group
        for g, members in enumerate(self.groups[part]):
            home[members] = g
        for g in range(len(self.groups[part])):  # the group of the last nearest entry first: it mostly still is the nearest
            measure(g, np.flatnonzero(home[was] == g))
        for g in range(len(self.groups[part])):
            reach = bounds[:, g] - drifts[stamps[:, g], g]
            measure(g, np.flatnonzero((home[was] != g) & (reach <= np.sqrt(best) * (1 + 1e-9))))
        return best


def _assigned(books: _Books, batch: pa.RecordBatch, i: int, width: int):
    """A block's updated state and the summed squared distance of every vector."""
    parts = len(books.groups)
    codes = numbers(batch.column("codes")[i], np.int32, -1, parts, width // parts)
    groups = max(len(g) for g in books.groups)
    if len(batch.column(2)[i].as_buffer()):
        near, bounds, stamps = (
            numbers(batch.column(name)[i], kind, parts, len(codes), *more).copy()
            for name, kind, more in zip(STATE, (np.uint16, np.float32, np.uint8), ((), (groups,), (groups,)))
        )
    else:  # the first round knows no bounds
        near = np.zeros((parts, len(codes)), dtype=np.uint16)
        bounds = np.full((parts, len(codes), groups), -np.inf, dtype=np.float32)
        stamps = np.zeros(bounds.shape, dtype=np.uint8)
    errors = sum(books.assign(p, codes[:, p].astype(np.int64), near[p], bounds[p], stamps[p]) for p in range(parts))
    return (near, bounds, stamps), errors


def _next_state(books: _Books, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                state, _ = _assigned(books, batch, i, width)
                made = [pa.array([s.tobytes()], pa.binary()) for s in state]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1), *made], batch.schema.names)

    return run


def _totals(size: int, parts: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * size, width // parts), dtype=np.int64)
        counts = np.zeros(parts * size, dtype=np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                codes = numbers(batch.column("codes")[i], np.int32, -1, parts, width // parts)
                near = numbers(batch.column("near")[i], np.uint16, parts, -1)
                for p in range(parts):
                    slots = near[p].astype(np.int64) + p * size
                    counts += np.bincount(slots, minlength=len(counts))
                    np.add.at(sums, slots, codes[:, p])
        yield cell_totals(sums, counts)

    return run


def _coded(books: _Books, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (near, _, _), errors = _assigned(books, batch, i, width)
                written = [code.tobytes().hex() for code in near.T.astype(np.uint8)]
                rows = batch.column(0).slice(i, 1).flatten()
                yield pa.RecordBatch.from_arrays([rows, pa.array(written), pa.array(errors)], ["row", "code", "error"])

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, width: int = 64, scale: float = 1024.0,
    vec_id: str = "vec_id", vector: str = "embedding", into: str = "code",
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's code, and the codebooks ``[part, entry, position]``.

    Components become ``floor(scale * x)``. Each codebook starts with that
    part of the vectors with the ``entries`` smallest ids (at most 256), equal
    ids by their components and rows without an id last. A round assigns every
    part to the nearest entry, ties to the lower index, and moves the entries
    to the floor of their parts' mean; unused ones stay.

    The table has the columns of ``vectors`` but the vector, and a struct
    ``into``: ``code``, two hex digits per part, and ``error``, the squared
    distance to what the code stands for. A column already called ``into`` is
    replaced. Left out are vectors that are null, have another length, or hold
    null, non-finite or huge components (2**27 and more once scaled). Repeated
    rows count as often as they occur.
    """
    if not 0 < entries <= 256 or width % parts:
        raise ValueError("entries must be 1 to 256, and parts must divide the width")
    base = vectors if into.lower() in (vec_id.lower(), vector.lower()) else vectors.drop(into)
    whole = whole_vectors(base, vector, width, scale)
    first = whole.select(F.col(vec_id).alias("k"), F.col(vector).alias("v")).orderBy(F.asc_nulls_last("k"), "v").limit(entries).collect()
    start = np.array([r.v for r in first], dtype=np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)

    blocks = packed(whole, vector, width)
    for name in STATE:
        blocks = blocks.withColumn(name, F.lit(b""))
    row = StructField("row", blocks.schema["rows"].dataType.elementType)
    held = free_name(base, "_made")
    made = F.struct("code", "error").alias(held)
    if not first:
        none = vectors.sparkSession.createDataFrame([], StructType([row, StructField("code", StringType()), StructField("error", LongType())]))
        return none.select("row.*", made).withColumnRenamed(held, into), start

    spark, books, path = vectors.sparkSession, _Books(start), None
    for _ in range(rounds):
        before, path = path, scratch_path(spark, "vector-bounds")
        blocks = written_once(blocks.mapInArrow(_next_state(books, width), blocks.schema), path)
        if before:
            remove_own(spark, before)
        newest = books.history[-1]
        flat = newest.reshape(-1, newest.shape[2])
        moved = means(blocks.mapInArrow(_totals(newest.shape[1], parts, width), "cell long, total long, n long"), flat)
        books.history.append(moved.reshape(newest.shape))
    coded = blocks.mapInArrow(_coded(books, width), StructType([row, StructField("code", StringType()), StructField("error", LongType())]))
    return saved(coded, "vector-codes").select("row.*", made).withColumnRenamed(held, into), books.history[-1]
