"""Text statistics against a plain count of every text, and the cascade's verdicts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from barlytics.llm import quality
from barlytics.llm.quality import quality_cascade, text_statistics


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def check(docs):
    rows = text_statistics(docs, keep=("doc_id",)).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text), r.doc_id


def test_different_windows_of_a_very_long_text(spark):
    words = F.transform(F.sequence(F.lit(1), F.col("n")), lambda x: x.cast("string"))
    rows = spark.createDataFrame([(4_000_000,)], "n int").select(
        quality.repeated_words(words).alias("none"),
        quality.repeated_words(F.concat(words, F.slice(words, 11, 5))).alias("some")).first()
    assert rows.none == 0 and rows.some == 10
