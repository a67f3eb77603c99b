"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import checkpoint_dir

#: ASCII capitals and their small letters; other letters keep their case.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SMALL = CAPITALS.lower()
#: Most keys that ``join_counted`` sends to every task.
CROWDED = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor costs a reread and not the
    work before it.  Unlike a checkpoint, the table is columnar and compressed.
    """
    return _stored_at(df, _new_folder(df.sparkSession, name))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``stored`` for tables that are read within the block only; they are removed at its end.

    What the block hands on must be stored for good before it ends.
    """
    made: list[str] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        made.append(_new_folder(spark, name))
        return _stored_at(df, made[-1])

    try:
        yield store
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined with ``keys``, which hold each key once and in ``n`` at least how many of the rows have it.

    Keys that hold more than a ``CROWDED``th of all rows each can't be more than ``CROWDED``.
    They are sent to the rows; only rows of other keys are dealt out by key, which spreads
    them evenly.  Both tables are read more than once and should be stored ones.
    """
    crowded = F.col("n") > (keys.agg(F.sum("n")).first()[0] or 0) / CROWDED
    few = keys.where(crowded)
    rest = rows.join(F.broadcast(few.select(on)), on, "left_anti")
    return rows.join(F.broadcast(few), on).unionByName(rest.join(keys.where(~crowded), on))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, SMALL)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def positions(count: Column) -> Column:
    """0, 1, ... up to but without ``count``; empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))


def covered(starts: Column, width: Column | int) -> Column:
    """How many places the windows of ``width`` at the ascending ``starts`` cover together."""
    width = F.lit(width).cast("long") if isinstance(width, int) else width.cast("long")
    zero = F.struct((-width).alias("last"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        starts, zero,
        lambda a, x: F.struct(x.cast("long").alias("last"),
                              (a["total"] + F.least(width, x.cast("long") - a["last"])).alias("total")),
        lambda a: a["total"])
