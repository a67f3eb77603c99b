"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and mix.

Each stage takes the documents that the one before it kept, together with the folder
of the side tables, and returns documents with the same columns.  The last stage adds
how often each document is to be read.  ``run`` stores every stage's result on shared
storage, so that a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import decontamination, jobs, mixing, near_duplicates, secrets, toxicity
from barlytics.llm.common import read_table, stored


def own_key() -> Column:
    """Id and text of a row, as ids may be null or shared; ordered by id, null last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the model learns from the labelled ones."""
    model = jobs.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), *model) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates, once."""
    docs = docs.withColumn("_row", own_key())
    classes = near_duplicates.near_duplicate_classes(docs, id_col="_row")
    first = classes.where(F.col("_row").eqNullSafe(F.col("class_id"))).select(F.col("_row").alias("_first")).distinct()
    return docs.dropDuplicates(["_row"]).join(first, F.col("_row").eqNullSafe(F.col("_first")), "left_semi").drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    docs = docs.withColumn("_row", own_key())
    marked = decontamination.mark_contamination(docs, read_table(spark, folder, "benchmark"), keep=("_row",)).where("contaminated")
    marked = marked.select(F.col("_row").alias("_marked")).distinct()
    return docs.join(marked, F.col("_row").eqNullSafe(F.col("_marked")), "left_anti").drop("_row")


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets that look live masked in the text."""
    return secrets.mask_secrets(docs)


def weigh_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``rate`` and ``copies``: how often to read each for the target shares of languages.

    Columns of these names that documents already have are replaced.
    """
    docs = docs.drop("rate", "copies").withColumn("_row", own_key())
    labelled = jobs.labelled_documents(docs, read_table(spark, folder, "labels"))
    mixed = mixing.mix_to_weights(docs, labelled, jobs.LANGUAGE_WEIGHTS, id_col="_row", domain_col="lang")
    rates = mixed.groupBy(F.col("_row").alias("_rated")).agg(F.max("rate").alias("rate"), F.max("copies").alias("copies"))
    return docs.join(rates, F.col("_row").eqNullSafe(F.col("_rated")), "left").drop("_row", "_rated")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", mask_live_secrets),
    ("mixing", weigh_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
