"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmetrics.llm import byte_bpe, packing, page_text, personal_data, quality_rules, similar_documents, toxicity
from dialmetrics.llm import license_scan, vector_clusters, vector_codes, vector_search, warc
from dialmetrics.llm.common import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(read_table(spark, folder, "pages"))


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, as the merged index of these lists them."""
    index = warc.capture_histories(read_table(spark, folder, "pages"))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return index.select(*first, *[c for c in index.columns if c not in first])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048, with a checksum per piece."""
    ranks = byte_bpe.ranks_of_json(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.pack(read_table(spark, folder, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_documents.similar_documents(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
    return judged.select("doc_id", *[F.col("quality")[n].alias(n) for n in names])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score(docs.withColumn("held_out", F.coalesce(held_out(), F.lit(False))), model)
    return scored.select(
        "doc_id", "held_out", "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both results."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(coded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts, a digest of the basic spans, and all spans."""
    found = personal_data.with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.col("personal").base

    def count(kind: str):
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(personal_data.written(base), 256).alias("base_sha256"),
        personal_data.written(F.col("personal").all).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return vector_search.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def _digest(numbers: np.ndarray) -> str:
    """SHA-256 of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.reshape(-1).tolist())).encode()).hexdigest()


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster out of eight, with the distance to its centroid and a digest of that."""
    grouped, centroids = vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    digests = F.array(*[F.lit(_digest(c)) for c in centroids]).cast("array<string>")
    return grouped.select("vec_id", "cluster.*", F.get(digests, F.col("cluster.cluster")).alias("centroid_sha256"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's four-byte code with its error, and the error summed over the vectors with its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = coded.select("vec_id", "label", "code.*")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))
