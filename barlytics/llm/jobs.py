"""The text operators applied to the tables of a folder: ``job(spark, folder)``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.config import checkpoint_dir
from barlytics.llm import (archive, decontamination, hard_negatives, language, mixing, near_duplicates, quality, repeated_spans, search,
                           secrets, text_classifier, toxicity, url_filter)
from barlytics.llm.common import read_table

#: host, path and verdict of the rules for crawled pages.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


#: Target shares of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
#: Rows with this remainder of their id's checksum are held out from learning.
FOLDS, HELD_OUT = 4, 2
TOXIC_FROM = 0.3
#: The same for quality.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
GOOD_FROM = 0.3
#: Labelled documents that a classifier learns from at most: few enough to send their ids to every task.
LEARN_FROM = 50_000


def held_out(folds: int = FOLDS, remainder: int = HELD_OUT) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == remainder, F.lit(False))


def learning_sample(labels: DataFrame) -> DataFrame:
    """An even sample of about ``LEARN_FROM`` rows of ``labels``, or all if there are fewer.

    ``labels`` has one row per doc_id.  The sample goes to every task, so that no text moves to meet its label.
    """
    share = min(1.0, LEARN_FROM / max(labels.count(), 1))
    return F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000)))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple:
    """Character model of ``docs`` and toxic features of those with a label; of several labels the highest counts."""
    letters = toxicity.learn_letters(docs)
    known = learning_sample(labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("_toxic")))
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    return letters, toxicity.learn_toxicity(labelled, letters, label_col="_toxic")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that ``labels`` lists, or an even sample of them."""
    return docs.join(learning_sample(labels.select("doc_id").distinct()), "doc_id", "left_semi")


def score_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity_score(F.col("text"), *model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    langs, model = language.learn_languages(docs.where(~held_out()))
    rows = language.detect_languages(docs, langs, model)
    return rows.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "langs")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the cascade's verdict for every document."""
    rows = quality.quality_cascade(read_table(spark, folder, "documents"))
    failed = F.lit(False)
    for rejects in quality.base_rules().values():
        failed = failed | rejects
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each record."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    archive.write_archive(read_table(spark, folder, "pages"), path)
    return archive.read_archive(spark, path).select(
        F.col("page").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", "refers_to",
        F.octet_length("record").cast("long").alias("record_bytes"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document, counted by kind and by whether they look live."""
    rows = secrets.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_PATTERNS))

    def count(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", keep)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    return rows.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in secrets.BASE_PATTERNS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_examples"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    rows = decontamination.mark_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the documents to target shares by language, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    labelled = labelled_documents(docs, read_table(spark, folder, "labels"))
    return mixing.mix_to_weights(docs, labelled, LANGUAGE_WEIGHTS, domain_col="lang")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates for every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated byte strings, as sizes and a digest."""
    rows = repeated_spans.remove_repeated_spans(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out fold; of several labels the lowest counts."""
    docs = read_table(spark, folder, "documents")
    held = held_out(QUALITY_FOLDS, QUALITY_HELD_OUT)
    labels = read_table(spark, folder, "labels").where(~held).groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    classes = text_classifier.learn_classes(docs.select("doc_id", "text").join(learning_sample(labels), "doc_id"), label_col="_quality")
    scored = docs.select("doc_id", text_classifier.quality_score(F.col("text"), classes).alias("score"))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh counts for the class after its own, as a wrong label would."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 100 == 0)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
