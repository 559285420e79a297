"""License names and license texts in documents.

Every run of a few words of a text is hashed and joined with the places where
it stands in known license passages. Runs quoted in order share one diagonal,
the text's place minus the passage's. Votes are counted per diagonal,
neighbouring diagonals are merged so that a word more or less doesn't break a
quotation, and a span counts if its runs cover enough of the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dialmetrics.llm.common import slices
from dialmetrics.llm.words import hashed_words, mixed

#: Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words in a run.
RUN = 4
#: Diagonals at most this far apart belong to one quotation.
SHIFT = 6
#: Least share of a passage's words that a quotation covers.
COVER = 0.75
#: Runs of all known passages together, at most: every task holds them.
MOST_RUNS = 1_000_000

_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_SPREAD = mixed(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)
NAMED = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>"


@cache
def known_passages() -> tuple[tuple[str, str], ...]:
    """The ``(label, passage)`` pairs that come with the package."""
    text = files(__package__).joinpath("license_texts.txt").read_text(encoding="utf-8")
    return tuple((m[1], m[2].strip()) for m in re.finditer(r"(?ms)^\[(.+?)\]\n(.*?)(?=^\[|\Z)", text))


def _words(texts: pa.Array):
    """Runs of texts with their words' hashes; letters and digits of ASCII and all other characters form words."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    _, ends, data = texts.buffers()
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    spaced = np.where(_WORD_BYTES[data], data, np.uint8(32))
    return hashed_words(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, ends, pa.py_buffer(spaced)], offset=texts.offset))


def _runs(hashes: np.ndarray) -> np.ndarray:
    """A hash for every run of :data:`RUN` words."""
    n = max(len(hashes) - RUN + 1, 0)
    return mixed(sum((hashes[k : k + n] * _SPREAD[k] for k in range(RUN)), np.zeros(n, dtype=np.uint64))).view(np.int64)


def _hashes_of(text: str) -> np.ndarray:
    return next(_words(pa.array([text])))[2].hashes


def _named(hashes: np.ndarray, phrases: list[tuple[np.ndarray, str]]) -> tuple:
    """Where a text's words name a license: the columns of :data:`NAMED`."""
    places, labels = [], set()
    for phrase, label in phrases:
        n = max(len(hashes) - len(phrase) + 1, 0)
        found = np.flatnonzero(np.all([hashes[k : k + n] == word for k, word in enumerate(phrase)], axis=0))
        if len(found):
            places.append(found)
            labels.add(label)
    ends = (int(min(p[0] for p in places)), int(max(p[-1] for p in places))) if places else (None, None)
    return len(hashes), sum(map(len, places)), *ends, sorted(labels)


def _names(phrases: list[tuple[np.ndarray, str]]):
    """A row per text with what it names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                _named(words.hashes[words.first[d] : words.first[d + 1]], phrases)
                for at, to, words in _words(batch.column(2)) for d in range(to - at)
            ]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found), [pa.int64()] * 4 + [pa.list_(pa.string())])]
            if columns:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *columns], [*batch.schema.names[:2], *(c.split()[0] for c in NAMED.split(", "))]
                )

    return run


def _placed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row ``(at, run)`` for every run of words of every text."""
    for batch in slices(batches):
        for at, to, words in _words(batch.column(2)):
            runs = [_runs(words.hashes[words.first[d] : words.first[d + 1]]) for d in range(to - at)]
            sizes = [len(r) for r in runs]
            ids = batch.select([0, 1]).take(pa.array(np.repeat(np.arange(at, to), sizes)))
            places = np.concatenate([np.arange(n) for n in sizes])
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(places), pa.array(np.concatenate(runs))], [*ids.schema.names, "at", "run"]
            )


def find_licenses(
    docs: DataFrame, passages: Sequence[tuple[str, str]] | None = None, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The licenses of every document.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the places where one of
    :data:`PHRASES` stands, with the first and last as ``first_word`` and
    ``last_word``; ``base_labels`` of these phrases; ``labels``, also those of
    the ``passages`` quoted; and ``score``, 1 for a phrase, else the largest
    share of a quoted passage, else 0. Labels are sorted and joined by commas.

    A null text has no words. Repeated rows give repeated results; other
    columns are ignored. Passages of fewer than :data:`RUN` words are never found.
    """
    spark = docs.sparkSession
    known = [(label, _hashes_of(passage)) for label, passage in (known_passages() if passages is None else passages)]
    table = [
        (int(run), number, place, label, len(words))
        for number, (label, words) in enumerate(known) for place, run in enumerate(_runs(words))
    ]
    if len(table) > MOST_RUNS:
        raise ValueError(f"the passages have {len(table)} runs of words, more than {MOST_RUNS}")
    templates = F.broadcast(spark.createDataFrame(table, "run long, passage int, place long, label string, size int"))

    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    key = [StructField("id", rows.schema["id"].dataType), rows.schema["mark"]]
    runs = rows.mapInArrow(_placed_runs, StructType([*key, StructField("at", LongType()), StructField("run", LongType())]))
    votes = runs.join(templates, "run").groupBy("id", "mark", "passage", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.first("label").alias("label"), F.first("size").alias("size"), F.collect_set("place").alias("places"),
        F.min("at").alias("start"), F.max("at").alias("end"),
    )
    order = Window.partitionBy("id", "mark", "passage").orderBy("diagonal")
    begins = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT, F.lit(True))
    span = F.sum(F.col("begins").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    spans = votes.withColumn("begins", begins).withColumn("span", span).groupBy("id", "mark", "passage", "span").agg(
        F.first("label").alias("label"), F.first("size").alias("size"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
        F.min("start").alias("start"), F.max("end").alias("end"),
    )
    following = F.concat(F.slice("places", 2, F.size("places")), F.array(F.col("size").cast("long")))
    steps = F.zip_with("places", following, lambda a, b: F.least(b - a, F.lit(RUN)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s) / F.col("size")
    found = spans.withColumn("covered", covered).where(F.col("covered") >= COVER)

    # licenses share wording: of the passages found in overlapping places, the best covered counts,
    # and of equals the one that is as long as its quotation
    order = Window.partitionBy("id", "mark").orderBy("start", "end", "passage")
    apart = F.coalesce(F.col("start") > F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    area = F.sum(F.col("apart").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    fit = F.struct("covered", -F.abs(F.col("end") - F.col("start") + RUN - F.col("size")))
    best = F.max(fit).over(Window.partitionBy("id", "mark", "area"))
    found = found.withColumn("apart", apart).withColumn("area", area).withColumn("best", best).where(fit == F.col("best"))
    quoted = found.groupBy(F.col("id").alias("of"), F.col("mark").alias("of_mark")).agg(
        F.collect_set("label").alias("quoted"), F.max("covered").alias("share")
    )

    phrases = [(_hashes_of(phrase), label) for phrase, label in PHRASES.items()]
    named = rows.mapInArrow(_names(phrases), StructType(key + StructType.fromDDL(NAMED).fields))
    same = F.col("id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark"))
    base = F.col("base_labels")
    return named.join(quoted, same, "left").select(
        F.col("id").alias(doc_id), "n_words", "n_base", "first_word", "last_word",
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("quoted", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
