"""Row filters and ordering on a few bars around a weekend."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlytics.operators import ordering
from barlytics.operators.dedupe import distinct_rows

TIMES = ["2024-07-05 16:00", "2024-07-05 16:03", "2024-07-06 16:59", "2024-07-07 22:00", "2024-07-08 17:00"]


@pytest.fixture(scope="module")
def rows(spark):
    made = [("f", "S", t, i, float(i) if i % 2 else None) for i, t in enumerate(TIMES)]
    df = spark.createDataFrame(made, "feed string, symbol string, t string, i int, close double")
    return df.withColumn("time", F.to_timestamp("t"))


def kept(df):
    return [r.i for r in df.orderBy("i").collect()]


def test_order_split_and_copies(rows):
    assert [r.i for r in ordering.sort_series(rows, descending=True).collect()] == [4, 3, 2, 1, 0]
    split = ordering.fraction_split(rows.withColumn("seq_index", F.col("i") + 1), 0.6)
    assert {r.i: r.split for r in split.collect()} == {0: "train", 1: "train", 2: "train", 3: "test", 4: "test"}
    assert distinct_rows(rows.union(rows)).count() == 5 and distinct_rows(rows, ["feed"]).count() == 1
