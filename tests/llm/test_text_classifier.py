"""Quality scores: accuracy on held-out documents, statistics of long texts, odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from barlytics.llm import jobs, tokens
from barlytics.llm.text_classifier import STATISTICS, learn_classes, quality_score, statistics


def test_held_out_documents(spark, sf001):
    rows = jobs.classify_quality(spark, sf001)
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    marked = rows.join(labels, "doc_id").where("held_out").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    shares = dict(marked.collect())
    assert shares[0] > 0.9 and shares[1] > 0.95
    assert rows.where("score is null or score < 0 or score > 1 or predicted <> cast(score >= 0.3 as int)").isEmpty()


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    texts = ["Seven cooks! bake\n\nbread & 12 cakes" * 50, None, "", "one", "ß" * 4000 + " end"]
    whole = statistics(texts)
    monkeypatch.setattr(tokens, "CHUNK", 100)
    assert whole.shape == (5, STATISTICS) and np.isfinite(whole).all() and np.allclose(statistics(texts), whole)
