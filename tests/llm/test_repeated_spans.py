"""Removed bytes against a table of every string of the corpus."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from barlytics.llm import repeated_spans
from barlytics.llm.common import stored
from barlytics.llm.repeated_spans import LENGTH, remove_repeated_spans


def check(docs):
    texts = [((r.text or "").encode(), r.doc_id) for r in docs.select("doc_id", "text").collect()]
    often = Counter(t[i:i + LENGTH] for t, _ in texts for i in range(len(t) - LENGTH + 1))
    expected = []
    for t, doc in texts:
        gone, spans, until = bytearray(len(t)), 0, -1
        for i in range(len(t) - LENGTH + 1):
            if often[t[i:i + LENGTH]] > 1:
                spans += i > until
                gone[max(i, until):i + LENGTH] = b"\x01" * (i + LENGTH - max(i, until))
                until = i + LENGTH
        expected.append((str(doc), len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    rows = remove_repeated_spans(docs).collect()
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows]
    assert sorted(got) == sorted(expected)
    return sum(e[2] for e in expected)


def test_shared_strings_are_named_once_a_part(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "TOGETHER", 50)
    # A made-up notice that all texts share, between words of their own.
    notice = " ".join(f"item {i * i % 89} holds for case {i}" for i in range(25))
    rows = [(i, f"{i * 7919 % 1009} opens {notice} closes {i * 104729 % 1013}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    largest = []

    def store(df, name):
        table = stored(df, name)
        if "string" in df.columns:
            largest.append(table.where("string is not null").groupBy("anchor", "string").count().agg(F.max("count")).first()[0])
        return table

    repeated_spans.repeated_runs(docs.select("text", F.xxhash64("text").alias("node")), store).count()
    assert 1 < max(largest) <= 400 / 50 + 1
    assert check(docs) > 0


def test_long_texts_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "CHUNK", 300)
    words = " ".join(str(i * i) for i in range(400))
    rows = [(1, words), (2, "x" + words[450:1700]), (3, "y" * 900), (4, words[:199]), (5, "z " + words[700:905])]
    assert check(spark.createDataFrame(rows, "doc_id long, text string")) > 0
