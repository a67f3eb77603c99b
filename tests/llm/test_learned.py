"""Held-out accuracy of the learned operators, restored words, and mixing to targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.llm import  mixing, toxicity


def test_toxicity_learns_beside_texts_without_words(spark):
    # Short texts made up for the test; a long row of blanks fills a chunk of its own.
    rows = [("you rotten scoundrel", 1), ("a calm and sunny day", 0)] * 30 + [(" " * (1 << 20), 0), ("", 1), (None, 0), ("...", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int").coalesce(1)
    letters = toxicity.learn_letters(labelled)
    marks = toxicity.learn_toxicity(labelled, letters)
    scores = [r.s for r in labelled.select(toxicity.toxicity_score(F.col("text"), letters, marks).alias("s")).collect()]
    assert min(scores[0:60:2]) > 0.3 > max(scores[1:60:2]) and scores[60:] == [0.0] * 4
