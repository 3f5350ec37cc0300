"""Texts as numpy arrays: code points, words and word hashes of many documents at once.

Operators that run Python inside Spark tasks share these helpers.  Texts are
handled in slices of about 250,000 characters, so memory stays bounded
however many rows an Arrow batch has; only a single longer text is held whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_CHARS = 250_000
HASH_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def slices(texts: Iterable[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of consecutive texts of at most ``limit`` characters (or one longer text); null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield first, run


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and orders of hashes look random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, kept per Python worker."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            def table(base: int) -> np.ndarray:
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            cls.up, cls.down = table(HASH_BASE), table(pow(HASH_BASE, -1, 2**64))
        return cls.up, cls.down


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of some texts.

    ``codes`` holds the code points of all texts, joined by line feeds;
    ``offsets[i]`` is where text ``i`` begins in it.  Word ``j`` spans
    ``codes[starts[j]:ends[j]]``; the words of text ``i`` are those from
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        self.offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.offsets[1:])
        space = (self.codes == 32) | ((self.codes - np.uint32(9)) < 5)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edges = np.concatenate(([0], edges))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)

    def lowered(self) -> np.ndarray:
        """The code points with A-Z as a-z."""
        upper = (self.codes - np.uint32(65)) < 26
        return self.codes + (upper.astype(np.uint32) << np.uint32(5))

    def hashes(self, codes: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash per word, the same wherever the word stands."""
        return span_hashes(self.codes if codes is None else codes, self.starts, self.ends)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of disjoint spans in ascending order, from running polynomial sums over blocks of spans."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_CHARS, "right")))
        begin, end = int(starts[i]), int(ends[j - 1])
        up, down = _Powers.get(max(SLICE_CHARS, end - begin) + 1)
        total = np.zeros(end - begin + 1, np.uint64)
        np.cumsum((codes[begin:end].astype(np.uint64) + np.uint64(1)) * up[: end - begin], out=total[1:])
        a, b = starts[i:j] - begin, ends[i:j] - begin
        out[i:j] = (total[b] - total[a]) * down[a]
        i = j
    return mix(out)
