"""Incremental landing: merge each micro-batch's valid bars into the clean table.

A micro-batch writes only the trading days it touches.  Replaying a batch gives the same
table and the same quarantine, so the restart of a stream from its checkpoint neither
loses nor duplicates bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlytics.sources.landing import store_bars
from barlytics.sources.raw import as_text


def upsert_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str) -> None:
    store_bars(as_text(batch), clean_path, quarantine_path, f"stream-{batch_id}")
