"""Removal of every long byte string that occurs more than once in a corpus.

Each string of ``LENGTH`` bytes has an anchor: the place within it whose short byte
string has the smallest hash.  Equal strings have equal anchors at equal distances, so
only anchors that occur again need a look.  Where all bytes around an anchor occur again,
as within a copied passage, their hash alone tells so and no text is moved.  Only
surroundings that differ, as at the ends of a passage, are fetched, once each, and compared
by hashes of all their strings.  Passages that a large part of all texts share don't gather
in one task: see ``join_counted``.  Equal texts are handled as one text that is repeated as
a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.llm.common import join_counted, passing_tables, stored
from barlytics.llm.tokens import BASE, CHUNK, INVERSE, mix, powers

LENGTH = 200
#: Bytes that an anchor's hash covers.
GRAM = 32
WINDOW = LENGTH - GRAM + 1
#: Different surroundings of one anchor that are compared together in one task at most.
TOGETHER = 2000
#: Rows that a task hands on at a time.
ROWS = 10_000
PLACE = "anchor long, kind long, node long, first long, last long"
MATCHED = "node long, first long, last long, anchor long, string long, times long, open boolean"
#: Stores a table under a name and reads it back.
Store = Callable[[DataFrame, str], DataFrame]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))])


def string_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    if len(sums) <= length:
        return np.zeros(0, np.uint64)
    return mix((sums[length:] - sums[:-length]) * powers(INVERSE, len(sums) - length))


def overlapping_pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """UTF-8 texts in groups of about ``CHUNK`` bytes: index of the text, place in it, and bytes of each piece.

    A longer text is cut so that each of its strings lies whole in exactly one piece.
    """
    owners, places, group, size = [], [], [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        for begin in range(0, len(raw) - LENGTH + 1, CHUNK):
            piece = raw[begin:begin + CHUNK + LENGTH - 1]
            if group and size + len(piece) > CHUNK:
                yield np.array(owners), np.array(places), group
                owners, places, group, size = [], [], [], 0
            owners.append(i)
            places.append(begin)
            group.append(piece)
            size += len(piece)
    if group:
        yield np.array(owners), np.array(places), group


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings with one anchor: text, hashes of the anchor and of all bytes of the run, first and last start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    sums = prefix_sums(data)
    grams = string_hashes(sums, GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= WINDOW:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (WINDOW - width)], least[WINDOW - width:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(at)]
    start = np.flatnonzero(np.arange(len(at)) + LENGTH <= (begins + sizes)[text])
    text, at = text[start], at[start]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(text) != 0)])[:len(at)])
    last = np.append(first[1:], len(at))[:len(first)] - 1
    text, low, high = text[first], start[first], start[last]
    kind = mix((sums[high + LENGTH] - sums[low]) * powers(INVERSE, len(sums))[low])
    return text, grams[at[first]].view(np.int64), kind.view(np.int64), low - begins[text], high - begins[text]


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        node = batch["node"].to_numpy()
        for owner, place, texts in overlapping_pieces(batch["text"].tolist()):
            text, anchor, kind, first, last = anchors(texts)
            yield pd.DataFrame({"anchor": anchor, "kind": kind, "node": node[owner[text]],
                                "first": place[text] + first, "last": place[text] + last})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of each run."""
    def rows(texts: pd.DataFrame) -> Iterator[tuple]:
        for node, text, runs in zip(texts["node"], texts["text"], texts["runs"]):
            raw = text.encode("utf-8", "surrogatepass")
            for r in runs:
                yield r["anchor"], r["part"], r["times"], node, r["first"], raw[r["first"]:r["last"] + LENGTH]

    for batch in batches:
        cut = rows(batch)
        while part := list(islice(cut, ROWS)):
            yield pd.DataFrame(part, columns=["anchor", "part", "times", "node", "first", "around"])


def hashed_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Every string of ``LENGTH`` bytes in ``around``, as a hash, with the place of its row and its start in the text."""
    hashes = [string_hashes(prefix_sums(np.frombuffer(around, np.uint8)), LENGTH).view(np.int64) for around in rows["around"]]
    sizes = [len(h) for h in hashes]
    starts = np.repeat(rows["first"].to_numpy(), sizes) + np.concatenate([np.arange(n) for n in sizes])
    return pd.DataFrame({"run": np.repeat(np.arange(len(rows)), sizes), "start": starts, "string": np.concatenate(hashes)})


def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """First and last repeated start of each run, then the strings that other parts of an anchor have to know.

    Each such string comes once, with the ``times`` it occurs here.  It is ``open`` if finding
    it in another part would widen what is known to be repeated of its run.
    """
    strings = hashed_strings(rows)
    run = strings["run"].to_numpy()
    _, at, code = np.unique(strings["string"], return_index=True, return_inverse=True)
    single = rows["times"].to_numpy() == 1
    times = np.bincount(code, rows["times"].to_numpy()[run]).astype(np.int64)
    ends = strings[(times[code] > 1) & single[run]].groupby("run")["start"].agg(["min", "max"])
    node = rows["node"].to_numpy()
    yield pd.DataFrame({"node": node[ends.index], "first": ends["min"], "last": ends["max"]}).assign(
        anchor=None, string=None, times=None, open=None)
    divided = rows["part"].to_numpy()[run[at]] > 0
    at, times = at[divided], times[divided]
    run, start = run[at], strings["start"].to_numpy()[at]
    known = ends.reindex(run)
    inside = (known["min"].to_numpy() <= start) & (start <= known["max"].to_numpy())
    yield pd.DataFrame({"node": node[run], "first": start, "last": start, "anchor": rows["anchor"].to_numpy()[run],
                        "string": strings["string"].to_numpy()[at], "times": times, "open": (times == 1) & ~inside})


def _match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``compared`` for rows sorted by anchor and part; those of a part are compared together."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        final = (batch["anchor"] == batch["anchor"].iloc[-1]) & (batch["part"] == batch["part"].iloc[-1])
        if not final.all():
            yield from compared(pd.concat([*waiting, batch[~final]]))
            waiting = []
        waiting.append(batch[final])
    if waiting:
        yield from compared(pd.concat(waiting))


def repeated_anchors(rows: DataFrame, store: Store = stored) -> DataFrame:
    """Every run of strings whose anchor occurs again; those of equal texts once."""
    with passing_tables(rows.sparkSession) as passing:
        found = passing(rows.mapInPandas(_find_anchors, PLACE), "anchors")
        again = passing(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors-again")
        return store(join_counted(found, again, ["anchor"]).drop("n").dropDuplicates(["anchor", "node", "first"]), "repeated-anchors")


def differing(kinds: DataFrame, store: Store = stored) -> DataFrame:
    """The ``kinds`` of surroundings whose anchor also has others, with their number ``n``."""
    several = store(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors-that-differ")
    return store(join_counted(kinds, several, ["anchor"]), "differing")


def surroundings(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """The bytes of one place of each of ``kinds``, in parts of about ``TOGETHER`` where an anchor has more (else part 0)."""
    part = F.when(F.col("n") > TOGETHER, 1 + F.pmod(F.xxhash64("place"), F.ceil(F.col("n") / TOGETHER))).otherwise(0)
    runs = kinds.withColumn("part", part.cast("long")).groupBy("place.node").agg(
        F.collect_list(F.struct("anchor", "part", "times", "place.first", "place.last")).alias("runs"))
    texts = rows.join(runs.select("node"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    return texts.join(runs, "node").mapInPandas(_cut, "anchor long, part long, times long, node long, first long, around binary")


def found_in_other_parts(strings: DataFrame) -> DataFrame:
    """The ``open`` strings that another part of their anchor has too.

    A part names each string once, so that even one that all texts share makes a short list.
    """
    place = F.when(F.col("open"), F.struct("node", "first", "last"))
    return strings.groupBy("anchor", "string").agg(F.sum("times").alias("n"), F.collect_list(place).alias("places")).where(
        "n > 1").select(F.inline("places"))


def repeated_runs(rows: DataFrame, store: Store = stored) -> DataFrame:
    """Node, first and last start of runs of strings whose bytes all occur again in some string of another place.

    All strings of a run cover its anchor, so the first and last repeated one tell which bytes go.
    """
    places = repeated_anchors(rows, store)
    kinds = store(places.groupBy("anchor", "kind").agg(
        F.count("*").alias("times"), F.min(F.struct("node", "first", "last")).alias("place")), "surroundings")
    copied = kinds.where("times > 1").select("anchor", "kind", F.col("times").alias("n"))
    whole = join_counted(places, copied, ["anchor", "kind"]).select("node", "first", "last")
    around = surroundings(rows, differing(kinds, store)).repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    matched = store(around.mapInPandas(_match, MATCHED), "matched")
    alone = matched.where("string is null").select("node", "first", "last")
    return whole.union(alone).union(found_in_other_parts(matched.where("string is not null")))


REMAINS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


@F.pandas_udf(REMAINS)
def _remove(text: pd.Series, runs: pd.Series, copied: pd.Series) -> pd.DataFrame:
    rows = []
    for t, found, again in zip(text, runs, copied):
        raw = t.encode("utf-8", "surrogatepass")
        spans: list[list[int]] = []
        found = [(0, len(raw) - LENGTH)] if again and len(raw) >= LENGTH else sorted(
            (r["first"], r["last"]) for r in (found if found is not None else ()))
        for first, last in found:
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], last + LENGTH)
            else:
                spans.append([first, last + LENGTH])
        ends = [0, *(x for s in spans for x in s), len(raw)]
        rows.append((len(raw), sum(b - a for a, b in spans), len(spans), b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_spans(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, n_bytes, n_removed, n_spans and kept, the remaining UTF-8 bytes.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts elsewhere, in
    the same text or another.  Null counts as empty; repeated rows repeat each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(text.alias("text"), F.xxhash64(text).alias("node"))
    copies = rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node", F.lit(True).alias("copied"))
    with passing_tables(docs.sparkSession) as passing:
        matches = repeated_runs(rows, passing).groupBy("node").agg(F.collect_list(F.struct("first", "last")).alias("found"))
        marks = stored(matches.join(copies, "node", "full"), "repeated-runs")
    marked = docs.select(*keep, text.alias("_text"), F.xxhash64(text).alias("node")).join(marks, "node", "left")
    return marked.select(*keep, _remove("_text", "found", F.coalesce("copied", F.lit(False))).alias("_r")).select(*keep, "_r.*")
