"""Benchmark decontamination by winnowing.

Documents and benchmark items are reduced to fingerprints: of every nine consecutive
five-word hashes, the smallest.  Thirteen shared words hold nine shared hashes, hence
the same smallest one, so each shared window of thirteen words leads to a joined
fingerprint.  The documents found that way are then read in full and every shared
window is marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import ascii_lower, covered, let, positions, split_words

#: Everything in ASCII but digits and small letters parts words.
PARTS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a window, and of the pieces hashed for fingerprints.
WINDOW = 13
GRAM = 5


def word_hashes(text: Column) -> Column:
    return F.transform(split_words(ascii_lower(text), PARTS), lambda w: F.xxhash64(w))


def window_hashes(hashes: Column, width: int | Column) -> Column:
    """One hash for every ``width`` consecutive words."""
    width = F.lit(width) if isinstance(width, int) else width
    return let(hashes, lambda h: F.transform(positions(F.size(h) - width + 1), lambda i: F.xxhash64(F.slice(h, i + 1, width))))


def fingerprints(grams: Column) -> Column:
    """The smallest hash of each run of ``WINDOW - GRAM + 1`` hashes, without repeats."""
    run = WINDOW - GRAM + 1
    return let(grams, lambda g: F.array_distinct(F.transform(
        positions(F.size(g) - run + 1), lambda i: F.array_min(F.slice(g, i + 1, run)))))


def _hits(hashes: Column, items: Column, widths: list[int]) -> Column:
    """Count of words within the items' windows, and the ids of the items with one."""

    def starts(width: int) -> Column:
        wanted = F.flatten(F.transform(F.filter(items, lambda x: x["_width"] == width), lambda x: x["_windows"]))
        return let(wanted, lambda want: let(window_hashes(hashes, width), lambda have: F.filter(
            positions(F.size(have)), lambda i: F.array_contains(want, F.get(have, i)))))

    def places(width: int) -> Column:
        return F.flatten(F.transform(starts(width), lambda i: F.sequence(i, i + width - 1)))

    def met(width: int) -> Column:
        return let(window_hashes(hashes, width), lambda have: F.transform(
            F.filter(items, lambda x: (x["_width"] == width) & F.arrays_overlap(have, x["_windows"])), lambda x: x["_item"]))

    n_hit = covered(starts(WINDOW), WINDOW) if widths == [WINDOW] else F.size(F.array_distinct(
        F.flatten(F.array(*[places(n) for n in widths])))).cast("long")
    ids = F.array_sort(F.array_distinct(F.flatten(F.array(*[met(n) for n in widths]))))
    return F.struct(n_hit.alias("n_hit"), F.array_compact(ids).alias("items"))


def mark_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Words of each document that lie in a window shared with a benchmark item.

    A window is ``WINDOW`` consecutive words of an item, or all words of a shorter one.
    Returns the columns ``keep``, n_words, n_hit, items (ids as strings, sorted, each
    once) and contaminated: whether the hits are a twentieth of the words or more.
    Null and empty texts have no words and no hits; repeated rows are judged each;
    without items nothing is hit.
    """
    known = items.select(F.col(item_col).cast("string").alias("_item"), word_hashes(F.col(item_text_col)).alias("_h"))
    known = known.where(F.size("_h") > 0).withColumn("_width", F.least(F.size("_h"), F.lit(WINDOW)))
    known = known.withColumn("_windows", F.array_distinct(window_hashes(F.col("_h"), F.col("_width"))))
    known = known.withColumn("_grams", window_hashes(F.col("_h"), GRAM))
    known = known.withColumn("_prints", F.when(F.col("_width") == WINDOW, fingerprints(F.col("_grams"))).otherwise(F.col("_windows")))
    # At most twelve widths below the full window; each needs hashes of that width on the documents' side.
    short = sorted(r[0] for r in known.where(F.col("_width") < WINDOW).select("_width").distinct().collect())

    key = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    hashed = docs.select(F.col(text_col).alias("_text"), key.alias("_key")).withColumn("_h", word_hashes(F.col("_text")))
    hashed = hashed.withColumn("_grams", window_hashes(F.col("_h"), GRAM))
    prints = fingerprints(F.col("_grams"))
    if short:
        prints = F.array_distinct(F.concat(prints, *[window_hashes(F.col("_h"), n) for n in short]))
    seen = hashed.select("_key", F.explode(prints).alias("_print"))
    listed = known.select("_item", "_width", "_windows", F.explode("_prints").alias("_print"))
    met = seen.join(listed.select("_print").distinct(), "_print", "left_semi").distinct()
    shared = (met.join(listed, "_print").select("_key", "_item", "_width", "_windows").distinct()
              .groupBy("_key").agg(F.collect_list(F.struct("_item", "_width", "_windows")).alias("_items")))

    rows = docs.select(*keep, F.col(text_col).alias("_text"), key.alias("_key")).join(shared, "_key", "left")
    widths = [*short, WINDOW]
    nothing = F.struct(F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    rows = rows.withColumn("_result", let(split_words(ascii_lower(F.col("_text")), PARTS), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.when(F.col("_items").isNotNull(), let(F.transform(w, lambda x: F.xxhash64(x)),
                                                lambda h: _hits(h, F.col("_items"), widths))).otherwise(nothing).alias("hits"))))
    rows = rows.select(*keep, "_result.n_words", "_result.hits.n_hit", "_result.hits.items")
    return rows.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
