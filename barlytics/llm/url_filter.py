"""Allow and block rules for URLs, matched by hashed expressions.

A rule is a host and a path prefix; it holds for the host, all its subdomains and
every path that starts with its path.  Each URL is expanded into the host suffixes
and path prefixes that a rule could name.  Expressions and rules meet in an equi-join
on a short prefix of their digests; the full digest then confirms the match, and the
longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import ascii_lower

SPLIT_URL = r"://([^/?#]*)([^?#]*)"
#: Hexadecimal digits of a digest that the join compares first.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Host with ASCII letters in lower case; empty without ``://`` or for null."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, SPLIT_URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, SPLIT_URL, 2), F.lit(""))


def _keyed(df: DataFrame, host: str, path: str) -> DataFrame:
    # The separator keeps apart a longer host and a longer path.
    digest = F.sha2(F.concat_ws(" ", host, path), 256)
    return df.withColumn("_digest", digest).withColumn("_short", F.substring("_digest", 1, PREFIX_DIGITS))


def filter_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
                keep: tuple[str, ...] = ("page_id",), default: str = "allow") -> DataFrame:
    """Judge every URL: the columns ``keep``, host, path, rule and verdict.

    ``rules`` has the string columns host, path and verdict.  Where no rule fits,
    rule is null and verdict is ``default``.  Of rules of equal length, the greater
    text wins, then block over allow.  Repeated rows are judged each; null URLs have an
    empty host and path and fit no rule.
    """
    rules = rules.select(F.col("host").alias("_rule_host"), F.col("path").alias("_rule_path"),
                         F.col("verdict").alias("_verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("_rule_path")).distinct().collect() if r[0] is not None)
    judged = pages.select(*keep, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths])) if lengths else F.array(F.lit(""))
    asked = urls.select("host", "path", F.explode(suffixes).alias("_suffix"), prefixes.alias("_prefixes"))
    asked = _keyed(asked.select("host", "path", "_suffix", F.explode("_prefixes").alias("_prefix")), "_suffix", "_prefix")
    known = _keyed(rules, "_rule_host", "_rule_path").withColumnRenamed("_digest", "_rule_digest")
    rule = F.concat("_rule_host", "_rule_path")
    best = (asked.join(known, "_short").where(F.col("_digest") == F.col("_rule_digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), F.col("_verdict").alias("verdict"))).alias("_best")))
    return judged.join(best, ["host", "path"], "left").select(
        *keep, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
