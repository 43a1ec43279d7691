"""The corpus pipeline: every stage's decisions take effect on what the next one gets."""

from __future__ import annotations

import corpus_pipeline
from spendcast.llm.pieces import decode_documents, model_bytes


def test_pipeline_drops_masks_and_encodes(spark, sf001, tmp_path):
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark", "labels")}
    item = tables["benchmark"].first().text
    # Made-up documents: a benchmark passage, a copy of it, and a secret.
    added = [(10**6, f"Some words before. {item} Some words after."), (10**6 + 1, "password = hunter2hunter2 and more words here"),
             (10**6 + 2, "A clean text that nobody else has written down so far."),
             (10**6 + 3, "A clean text that nobody else has written down so far.")]
    docs = tables["documents"].unionByName(spark.createDataFrame(added, "doc_id long, text string"), allowMissingColumns=True)
    for name, table in {**tables, "documents": docs}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.decoded for r in decode_documents(encoded, model_bytes()).collect()}
    assert texts.keys() & {i for i, _ in added} == {10**6 + 1, 10**6 + 2}
    assert "hunter2" not in texts[10**6 + 1] and texts[10**6 + 2] == added[2][1]
    assert 0.5 * docs.count() < len(texts) < docs.count()
