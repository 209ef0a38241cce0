"""Texts as numpy arrays: character classes, words and word hashes.

Operators that look at every character of a corpus work on blocks of about a
million characters at a time: the texts of a block are joined by line feeds and
seen as one array of code points, so that the work per character runs in numpy
and memory stays bounded however long or short the texts are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

BLOCK_CHARS = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=1)
def capital_table() -> np.ndarray:
    """Whether each code point is a capital letter."""
    return np.fromiter((unicodedata.category(chr(c)) == "Lu" for c in range(0x110000)), bool, 0x110000)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` characters; one longer text
    is a block of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def joined(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts with a line feed after each, and where each begins (and the end)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return "\n".join(texts) + "\n", np.concatenate(([0], np.cumsum(lengths + 1)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(max(1, n), _PRIME, np.uint64))


class Words:
    """The words (runs of letters and digits) of a block of texts, in lower case.

    ``hashes``: a 64-bit hash per word; ``starts``/``ends``: its characters in
    ``points``, whose classes are ``kinds``; ``offsets``: where each text's words begin (and the end).
    """

    def __init__(self, texts: list[str]):
        text, at = joined([t.lower() for t in texts])
        self.points = code_points(text)
        self.kinds = kind = class_table()[self.points]
        inside = (kind == LETTER) | (kind == NUMBER)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        # The last character is a line feed, so every word that begins also ends.
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, at)
        self.text_starts = at
        if len(self.starts):
            lengths = self.ends - self.starts
            first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            place = np.arange(len(self.points), dtype=np.int32)[inside] - np.repeat(self.starts.astype(np.int32), lengths)
            values = (self.points[inside] + np.uint32(1)) * powers(lengths.max())[place]
            self.hashes = mix(np.add.reduceat(values, first))
        else:
            self.hashes = np.zeros(0, np.uint64)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and where each text's
    begin (and the end). A text with fewer words is one shingle; without words, none."""
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(words.offsets), np.int64)
    weight = powers(size)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    total = np.zeros(n, np.uint64)
    counts = np.diff(words.offsets)
    left = np.repeat(words.offsets[1:], counts) - np.arange(n)  # words from here to the text's end
    for k in range(size):
        total += np.where(left > k, padded[k:n + k], np.uint64(0)) * weight[k]
    first = np.repeat(words.offsets[:-1], counts) == np.arange(n)
    keep = (left >= size) | first
    sums = np.concatenate(([0], np.cumsum(keep)))
    return mix(total[keep]), sums[words.offsets]


def text_column(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch; null is empty."""
    return [t or "" for t in batch.column(name).to_pylist()]


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per key of a stream of batches that is sorted by ``key`` (a column
    without nulls). Only one key's rows are held besides the current batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and (a or held[-1].column(key)[0].as_py() != keys[a]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
