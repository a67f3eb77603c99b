"""Secret scans with corpus-wide ownership.

Patterns find candidate secrets with their places in the text.  The candidates' hashes
are then counted over the corpus by distinct repositories and owners: a value that
many owners have is an example that gets copied around, a value of a single owner
looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.common import stored

#: kind: pattern, group that holds the secret, its least length.
BASE_PATTERNS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Spans reported besides: tokens with a provider's prefix, and private keys.
MORE_PATTERNS = {
    "provider": (r"\b(?:gh[pousr]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}|[sr]k_live_[A-Za-z0-9]{20,})", 0, 20),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
}
PATTERNS = BASE_PATTERNS | MORE_PATTERNS
#: A value that this many owners have is an example.
EXAMPLE_OWNERS = 3
MASK = "[secret]"

SPAN = "struct<kind:string,rank:int,start:bigint,end:bigint,value:string>"


def pattern_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches with code-point places, from the pieces between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), matches.alias("match"), values.alias("value"))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["piece"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), F.lit(rank).alias("rank"), start.alias("start"), end.alias("end"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, zero, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def all_spans(text: Column) -> Column:
    """Spans of every kind by start, then kind in the order of ``PATTERNS``."""
    spans = F.concat(*[pattern_spans(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(PATTERNS.items())])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"], s["value"])))
    return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["rank"].alias("rank"), s["start"].alias("start"),
                                                   s["end"].alias("end"), s["value"].alias("value")))


def find_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository: Column | None = None,
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Spans of every document, each with its owners, repositories and whether it looks live.

    Returns the columns ``keep`` and ``spans``: an array of kind, start, end, value,
    owners, repositories and live.  Null texts have no spans; a null owner counts as
    one owner of its own.  Repeated rows are scanned each and count as one owner.
    Without ``repository``, every owner has one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    owner = F.coalesce(F.col(owner_col).cast("string"), F.lit("")) if owner_col in docs.columns else F.lit("")
    found = docs.select(*keep, owner.alias("_owner"), (owner if repository is None else repository).alias("_repository"),
                        all_spans(text).alias("_spans"), F.monotonically_increasing_id().alias("_row"))
    found = stored(found, "secret-spans")  # fixes the row numbers
    each = found.select("_row", "_owner", "_repository", F.posexplode("_spans").alias("_at", "_span"))
    each = each.withColumn("_hash", F.sha2("_span.value", 256))
    spread = (each.select("_hash", "_owner", "_repository").distinct().groupBy("_hash")
              .agg(F.count_distinct("_owner").alias("owners"), F.count_distinct("_repository").alias("repositories")))
    judged = each.join(spread, "_hash").groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
        "_at", "_span.kind", "_span.start", "_span.end", "_span.value", "owners", "repositories",
        (F.col("owners") < EXAMPLE_OWNERS).alias("live")))).alias("spans"))
    spans = F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType))
    return found.join(judged, "_row", "left").select(*keep, spans.alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """All rows and columns of ``docs``, with live-looking secrets replaced by ``MASK`` in the text."""
    # Plain names keep the given columns apart from those of the scan.
    names = [f"column{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    owner = names[docs.columns.index(owner_col)] if owner_col in docs.columns else owner_col
    rows = find_secrets(docs.toDF(*names), text, owner, keep=tuple(names))
    live = F.array_distinct(F.transform(F.filter("spans", lambda s: s["live"]), lambda s: s["value"]))
    longest_first = F.transform(F.array_sort(F.transform(live, lambda v: F.struct((-F.length(v)).alias("n"), v.alias("v")))), lambda s: s["v"])
    masked = F.aggregate(longest_first, F.col(text), lambda t, v: F.replace(t, v, F.lit(MASK)))
    return rows.withColumn(text, masked).select(*names).toDF(*docs.columns)
