"""Ids beside nulls, empty tables and very long texts, for every operator that copies ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendcast.llm.near_duplicates import near_duplicates
from spendcast.llm.pieces import encode_documents, model_bytes
from spendcast.llm.repeated_text import without_repeats
from spendcast.llm.secrets import scan_secrets
from spendcast.llm.toxicity import ToxicityModel, with_features
from spendcast.llm.url_rules import judge_urls

BIG = 2**53 + 1
OPERATORS = {
    "near duplicates": near_duplicates,
    "pieces": lambda docs: encode_documents(docs, model_bytes()),
    "repeated text": without_repeats,
    "secrets": scan_secrets,
    "toxicity": lambda docs: with_features(docs.fillna("", "text"), {}),
    "url rules": lambda docs: judge_urls(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_ids_stay_exact_and_odd_texts_pass(spark, name):
    texts = ["one text", None, "", "https://example.com/ " + "many words " * 30_000, "x" * 300_000, "one text"]
    rows = [(None, texts[0])] + [(BIG + 2 * i, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [row[0] for row in OPERATORS[name](docs).collect()]
    assert sorted(got, key=str) == sorted((i for i, _ in rows), key=str)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_toxicity_without_labels_scores_nothing(spark):
    docs = spark.createDataFrame([(BIG, "some text"), (None, None)], "doc_id long, text string")
    model = ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {tuple(r) for r in model.score(docs).collect()} == {(BIG, 0.0), (None, 0.0)}
