"""Bytes and words of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes of text handled together; a longer text stands alone.
CHUNK = 1 << 20

#: ASCII capitals as small letters, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words: letters, digits and all of non-ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK + CHUNK // 4), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """First index and UTF-8 texts of consecutive groups; null is empty."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and size + len(raw) > CHUNK:
            yield first, group
            group, size, first = [], 0, i
        group.append(raw)
        size += len(raw) + 1
    if group:
        yield first, group


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case, each ended by a line feed, and where each begins."""
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    return data, np.concatenate([[0], np.cumsum(sizes)])


class Words:
    """Words of joined texts: begin, end, and the text that each belongs to."""

    def __init__(self, data: np.ndarray, begins: np.ndarray):
        inside = IN_WORD[data]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
        self.begin, self.end = edges[0::2], edges[1::2]
        self.text = np.searchsorted(begins, self.begin, "right") - 1
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash of every word, or of its first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.begin + prefix)
        return mix((self._sums[end] - self._sums[self.begin]) * powers(INVERSE, len(self._sums))[self.begin])


def pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """UTF-8 texts in groups of about ``CHUNK`` bytes, each piece with the index of its text; null is empty.

    A longer text is cut between words, so that it takes no more memory than others.
    """
    owners, group, size = [], [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        cuts = [0, len(raw)]
        if len(raw) > CHUNK:
            breaks = np.flatnonzero(~IN_WORD[LOWER[np.frombuffer(raw, np.uint8)]])
            at = np.searchsorted(breaks, np.arange(CHUNK, len(raw), CHUNK))
            cuts = [0, *np.unique(breaks[at[at < len(breaks)]] + 1).tolist(), len(raw)]
        for begin, end in zip(cuts, cuts[1:]):
            if group and size + end - begin > CHUNK:
                yield np.array(owners), group
                owners, group, size = [], [], 0
            owners.append(i)
            group.append(raw[begin:end])
            size += end - begin + 1
    if group:
        yield np.array(owners), group


def distinct_pairs(text: np.ndarray, item: np.ndarray, count: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct pair of text and item, in their order, and how often it occurs (or the sum of ``count``)."""
    order = np.lexsort((item, text))
    text, item = text[order], item[order]
    count = np.ones(len(text), np.int64) if count is None else count[order]
    if not len(text):
        return text, item, count
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (item[1:] != item[:-1])]))
    return text[first], item[first], np.add.reduceat(count, first)
