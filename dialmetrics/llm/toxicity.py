"""Toxic passages: maximum-scoring segments over the words' log-odds.

Training counts in how many labelled texts each word, and each stem of its
first bytes, occurs. The log-odds between toxic and other texts are smoothed
by a Dirichlet prior in proportion to a term's share of all texts, and only
terms whose log-odds are significant are kept. Scoring runs over a text once
and finds every passage whose total no longer or shorter passage exceeds. The
expected number of chance passages with such a total, as extreme-value theory
gives it for log-odds, calibrates the text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmetrics.llm.common import free_name, let, slices, words_of
from dialmetrics.llm.words import hashed_words

#: Labelled texts that a model is fitted on, at most; those with the least hashed ids are taken.
SAMPLE = 20_000
#: Byte lengths of the stems that stand in for unlisted words, the longest first.
STEMS = (6, 5, 4)
#: Weight of the prior, in texts.
PRIOR = 50.0
#: Least log-likelihood ratio of a term's counts; few terms reach it by chance.
SIGNIFICANT = 12.0
#: What a word without listed terms takes from a passage.
DRIFT = 0.1

PASSAGES = "array<struct<first_word:int,last_word:int,log_odds:double>>"


@dataclass(frozen=True)
class Model:
    """Log-odds by sorted term hash, and the calibration of passages to a probability."""

    terms: np.ndarray
    log_odds: np.ndarray
    calibration: np.ndarray = field(default_factory=lambda: np.array([-9.0, 1.0, 1.0]))


def _levels(words) -> list[np.ndarray]:
    return [words.hashes, *(words.stems(n) for n in STEMS)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(term, toxic, texts)``; ``texts`` counts the texts of a batch with the term."""
    for batch in slices(batches, 4096):
        toxic = np.array(batch.column(1).to_pylist(), dtype=bool)
        found: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for at, to, words in hashed_words(batch.column(0)):
            terms = np.stack(_levels(words))
            for d in range(to - at):
                found[bool(toxic[at + d])].append(np.unique(terms[:, words.first[d] : words.first[d + 1]]))
        for label, lists in found.items():
            if lists:
                terms, texts = np.unique(np.concatenate(lists), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(np.full(len(terms), label)), pa.array(texts)],
                    ["term", "toxic", "texts"],
                )


def word_scores(words, model: Model) -> np.ndarray:
    """Every word's log-odds by its most specific listed term, or the drift."""
    scores = np.full(len(words.hashes), -DRIFT)
    if len(model.terms):
        for terms in reversed(_levels(words)):
            at = np.minimum(np.searchsorted(model.terms, terms), len(model.terms) - 1)
            listed = model.terms[at] == terms
            scores[listed] = model.log_odds[at[listed]] - DRIFT
    return scores


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, total)``, in order, by one pass over the positive scores."""
    sums = np.concatenate([[0.0], np.cumsum(scores)]).tolist()
    # first, last, sum before, sum at the end, and the place of the nearest earlier segment with a lower sum before it
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, before, upto = i, sums[i], sums[i + 1]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]  # those between start no lower
            if k < 0 or found[k][3] >= upto:
                break
            first, before = found[k][0], found[k][2]
            del found[k:]
        found.append((first, i, before, upto, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def evidence(found: list[tuple[int, int, float]], n_words: int) -> tuple[float, float, float]:
    """What a score depends on: 1, minus the log of the best passage's expected chance count, and the total."""
    if not found:
        return 1.0, 0.0, 0.0
    best = max(total for _, _, total in found)
    return 1.0, min(max(best - np.log(max(n_words, 1)), 0.0), 30.0), min(sum(t for _, _, t in found), 40.0) / 4


def _probability(rows: np.ndarray, calibration: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(rows @ calibration, -30, 30)))


def _calibrated(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    w = np.zeros(rows.shape[1])
    for _ in range(50):
        p = _probability(rows, w)
        slope = rows.T @ (toxic - p) - 0.01 * w
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(w)), slope)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _measured(model) -> object:
    """Rows of the evidence of texts with their label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for at, to, words in hashed_words(batch.column(0)):
                scores = word_scores(words, model.value)
                for d in range(to - at):
                    a, b = words.first[d], words.first[d + 1]
                    rows.append(evidence(passages(scores[a:b]), int(b - a)))
            columns = [pa.array(c, pa.float64()) for c in np.array(rows).reshape(-1, 3).T]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["x0", "x1", "x2", "toxic"])

    return run


def _once(texts: DataFrame) -> DataFrame:
    """``texts`` with most near copies left out: of texts that share a least shingle hash, that with the least id stays."""

    def least(words, seed: int):
        places = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
        return F.array_min(F.transform(places, lambda i: F.xxhash64(F.lit(seed), *[F.get(words, i + k) for k in range(3)])))

    keys = let(words_of(F.col("text")), lambda w: F.struct(*[least(w, s).alias(f"k{s}") for s in range(4)]))
    keyed = texts.select("id", "text", "toxic", keys.alias("key"))
    for seed in range(4):
        one = F.min_by(F.struct("id", "text", "toxic", "key"), F.struct("id", F.xxhash64("text")))
        keyed = keyed.groupBy(F.col(f"key.k{seed}")).agg(one.alias("one")).select("one.*")
    return keyed.select("text", "toxic")


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    sample: int = SAMPLE,
) -> Model:
    """A model of the texts that ``labels`` marks as toxic.

    Uses up to ``sample`` labelled ids and every text once, so that a text's
    copies don't make its words telling. Null labels are left out; an id that
    is labelled twice counts as toxic if one label says so. Without both kinds
    of texts the model lists no terms and calls nothing toxic.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna()
        .groupBy("id").agg((F.max("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    texts = _once(texts).persist()
    try:
        n_toxic, n_other = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
        if not n_toxic or not n_other:
            return Model(np.zeros(0, dtype=np.uint64), np.zeros(0))
        n = n_toxic + n_other
        share = F.col("texts") / n * PRIOR
        yes, no = F.col("toxic_texts"), F.col("texts") - F.col("toxic_texts")
        odds = F.log((yes + share) / (n_toxic + PRIOR - yes - share)) - F.log((no + share) / (n_other + PRIOR - no - share))
        surprise = yes * F.log(F.greatest(yes, F.lit(1)) * n / (F.col("texts") * n_toxic))
        surprise += no * F.log(F.greatest(no, F.lit(1)) * n / (F.col("texts") * n_other))
        listed = (
            texts.mapInArrow(_count_terms, "term long, toxic boolean, texts long")
            .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum(F.expr("if(toxic, texts, 0)")).alias("toxic_texts"))
            .where(yes * n_other > no * n_toxic)
            .select("term", odds.alias("log_odds"), surprise.alias("surprise"))
            .where(F.col("surprise") >= SIGNIFICANT)
            .toPandas()  # of at most ``sample`` texts
        )
        terms = listed.term.to_numpy(dtype=np.int64).view(np.uint64)
        order = np.argsort(terms)
        model = Model(terms[order], listed.log_odds.to_numpy(dtype=float)[order])
        shared = docs.sparkSession.sparkContext.broadcast(model)
        rows = texts.mapInArrow(_measured(shared), "x0 double, x1 double, x2 double, toxic boolean").toPandas()
    finally:
        texts.unpersist()
    measured = rows[["x0", "x1", "x2"]].to_numpy()
    return Model(model.terms, model.log_odds, _calibrated(measured, rows.toxic.to_numpy(dtype=float)))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score`` from 0 to 1 and the toxic ``passages``.

    Passages are word ranges with their log-odds. Null and empty texts have no
    passages and the score of a text without evidence. A column already called
    ``into`` is replaced; others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # the significant terms of a bounded sample
    base = docs if text.lower() == into.lower() else docs.drop(into)
    held = free_name(base, "_text")
    names = base.columns
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("log_odds", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = [], []
            for at, to, words in hashed_words(batch.column(len(names))):
                scores = word_scores(words, shared.value)
                for d in range(to - at):
                    a, b = words.first[d], words.first[d + 1]
                    found.append(passages(scores[a:b]))
                    rows.append(evidence(found[-1], int(b - a)))
            chances = _probability(np.array(rows).reshape(-1, 3), shared.value.calibration)
            listed = pa.array([[dict(zip(("first_word", "last_word", "log_odds"), p)) for p in f] for f in found], kind)
            made = pa.StructArray.from_arrays([pa.array(chances), listed], ["score", "passages"])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], made], [*names, into])

    made = StructType.fromDDL(f"`{into}` struct<score:double,passages:{PASSAGES}>")
    schema = StructType(base.schema.fields + made.fields)
    return base.withColumn(held, F.col(text)).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: Model, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, with unchanged columns."""
    verdict = free_name(docs, "_toxicity")
    return score(docs, model, text, verdict).where(F.col(verdict).score < limit).drop(verdict)
