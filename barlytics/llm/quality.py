"""Quality rules as a short-circuit cascade.

Every rule is a condition that rejects a document.  A sample tells what each rule
costs and how much it rejects; the rules then stand in one CASE expression, most
rejections per second first, so that a document meets no rule after the one that
rejects it.  The order changes the time and the reported first reason, never
whether a document is kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import covered, let, positions, split_words

#: Words are runs of anything but ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS_OUT = r"[^#*$%&|<>]+"
#: Words from which on a text's windows are compared by full hashes, which takes longer.
LONG = 100_000


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in three-word windows that occur at least twice."""
    zero = F.lit(0).cast("long")

    def starts(w: Column, n: Column, room: Column) -> Column:
        # A window's hash and its place share one long, so that sorting plain longs brings equal windows together.
        keys = F.sort_array(F.transform(positions(n - 2), lambda i: F.coalesce(
            F.pmod(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), room) * n + i, zero)))
        return let(keys, lambda k: F.filter(k, lambda x, j: (F.get(k, j - 1) >= x - x % n) | (F.get(k, j + 1) < x - x % n + n)))

    def places(w: Column, n: Column) -> Column:
        return let(F.call_function("div", F.lit(2**63 - 1), n) - 1, lambda room: F.transform(
            starts(w, n, room), lambda x: F.coalesce(x % n, zero)))

    def places_in_long(w: Column, n: Column) -> Column:
        # Many words leave too few bits for the hash in a shared long: different windows would look equal.
        keys = F.sort_array(F.transform(positions(n - 2), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.cast("long").alias("at"))))
        same = let(keys, lambda k: F.filter(k, lambda x, j: (F.get(k, j - 1)["hash"] == x["hash"]) | (F.get(k, j + 1)["hash"] == x["hash"])))
        return F.transform(same, lambda x: F.coalesce(x["at"], zero))

    return let(words, lambda w: let(F.greatest(F.size(w), F.lit(1)).cast("long"), lambda n: covered(
        F.sort_array(F.when(n > LONG, places_in_long(w, n)).otherwise(places(w, n))), 3)))


def text_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Word, symbol, line and repetition counts of every document.

    Returns the columns ``keep``, the text and ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines``
    (of those, equal to an earlier one) and ``n_repeat_words`` (words within
    three-word windows that occur at least twice).  Null and empty texts have zeros;
    repeated rows are counted each.
    """
    rows = docs.select(*keep, F.col(text_col).alias("text"))
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("_of_words", let(split_words(F.col("text"), BLANKS), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words"))))
    rows = rows.withColumn("_of_lines", let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))))
    return rows.select(
        *keep, "text", "_of_words.n_words", "_of_words.word_chars",
        F.length(F.regexp_replace(text, SYMBOLS_OUT, "")).cast("long").alias("n_symbols"),
        "_of_lines.n_lines", "_of_lines.n_dup_lines", "_of_words.n_repeat_words")


def base_rules() -> dict[str, Column]:
    """Rules on length and repetition."""
    return {
        "too_few_words": F.col("n_words") < 50,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    }


def default_rules() -> dict[str, Column]:
    """The base rules, then shares of symbols, repeated lines and capitals, and word length."""
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    return base_rules() | {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
        "capitals": 10 * capitals > 4 * F.col("word_chars"),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], text_col: str = "text",
                sample_rows: int = 300, seed: int = 7) -> list[str]:
    """Rule names by rejections per second on at most ``sample_rows`` documents.

    The bound only limits what the order is estimated from.  An empty table keeps
    the given order.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text_col).alias("text")).sample(0.1, seed).where(
        F.length("text") < 100_000).head(sample_rows)
    if not rows:
        return list(rules)
    sample = text_statistics(spark.createDataFrame(rows, "text string"))
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        hits = sample.select(F.count_if(F.coalesce(rejects, F.lit(False)))).first()[0]
        gain[name] = hits / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def quality_cascade(docs: DataFrame, rules: dict[str, Column] | None = None, text_col: str = "text",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The statistics of every document and ``failed_rule``: the first rule that rejects it, else null.

    A rule that is null for a document doesn't reject it.
    """
    rules = default_rules() if rules is None else rules
    order = order_rules(docs, rules, text_col)
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(name)).otherwise(verdict)
    return text_statistics(docs, text_col, keep).withColumn("failed_rule", verdict)
