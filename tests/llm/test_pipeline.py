"""The whole pipeline and each stage on odd rows."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_null_and_shared_ids_keep_different_texts(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    texts = ["rain fell on the old harbour", "seven cooks bake bread at dawn", "a quiet engine hums below", "maps show where rivers bend"]
    docs = spark.createDataFrame([*zip([None, None, 7, 7], texts), (None, item)], "doc_id long, text string")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, sf001).count() == 5
    assert sorted(r.text for r in corpus_pipeline.drop_contaminated(spark, docs, sf001).collect()) == sorted(texts)
