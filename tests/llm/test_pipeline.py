"""The stages from documents to packed sequences, on made-up documents with odd ones among them."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from dialmetrics.llm.common import read_table

GOOD = (
    "The ferry to the island leaves at nine and it takes an hour to cross. Most people who live there work on the "
    "mainland, so the first boat of the day is full. In winter the crossing is often rough, and the captain decides "
    "at dawn whether to sail. When the boat stays in port, the school is closed and nobody gets any post."
)
OTHER = (
    "Bread needs flour, water, salt and time. Mix them in the evening, leave the dough in a cool place, and bake it "
    "when you get up. A hot pot with a lid keeps the steam in, which gives the loaf a thin and crisp crust. Write to "
    "baker@mill.example for the recipe that we have used here since my aunt opened the shop."
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, sf001):
    """Real documents and labels to learn from, with made-up documents added."""
    path = tmp_path_factory.mktemp("corpus")
    docs = read_table(spark, sf001, "documents")
    rows = [(-1, GOOD), (-2, GOOD + " The end."), (-3, OTHER), (-4, None), (-5, ""), (-6, "one two " * 200), (-7, GOOD)]
    added = spark.createDataFrame(rows, "doc_id long, text string")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema if f.name not in ("doc_id", "text")]
    docs.unionByName(added.select("*", *blank)).write.parquet(f"{path}/documents.parquet")
    read_table(spark, sf001, "labels").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_decides(spark, folder):
    docs = read_table(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.where("doc_id < 0").collect()}
    assert set(kept["toxicity"]) == set(range(-7, 0))
    assert set(kept["quality rules"]) == {-1, -2, -3, -7}
    assert set(kept["near copies"]) == {-7, -3}
    assert kept["personal data"] == {-7: GOOD, -3: OTHER.replace("baker@mill.example", "[EMAIL]")}
    assert docs.where("n_chars <> length(text)").count() == 0
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_personal_data_without_a_length_column(spark):
    docs = spark.createDataFrame([(1, "a@b.example"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.hide_personal_data(spark, docs, "").collect()] == [(1, "[EMAIL]"), (2, None)]
