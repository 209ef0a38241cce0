"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces without a regular expression: every code point gets a
class, every class is a transition function of a four-state automaton, and as
such functions compose associatively, a two-level scan finds the state before
every character of a block at once. The distinct pieces that no earlier text had
are merged together, all in parallel, by pair ranks; all others come from a cache.

The cut follows the widely used pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.textarrays import (LETTER, NUMBER, OTHER, SPACE, blocks, class_table, code_points,
                                     joined, text_column)
from citylake.session import ensure_package_on_executors

# States before a character: a piece may begin with an apostrophe here (OPEN); it
# may not, as the character joins a run of symbols (SYMBOLS); one or two letters
# of a contraction such as 's or 'll are still to come.
OPEN, SYMBOLS, ONE_LEFT, TWO_LEFT = 0, 1, 2, 3
# Next state by character class (rows) and state (columns).
_LETTER, _SPACE, _SYMBOL, _SHORT, _LONG, _SAME = range(6)
TRANSITIONS = np.array([
    [OPEN, OPEN, OPEN, ONE_LEFT],             # letters, digits and white space but the space itself
    [SYMBOLS, SYMBOLS, SYMBOLS, SYMBOLS],     # a space joins the run behind it
    [SYMBOLS, SYMBOLS, SYMBOLS, SYMBOLS],     # other symbols
    [ONE_LEFT, SYMBOLS, SYMBOLS, SYMBOLS],    # an apostrophe before s, t, m or d
    [TWO_LEFT, SYMBOLS, SYMBOLS, SYMBOLS],    # an apostrophe before re, ve or ll
    [OPEN, SYMBOLS, ONE_LEFT, TWO_LEFT],      # identity, for padding
], np.uint8)
_PIECES_KEPT = 400_000
_LONG_PIECE = 200  # Bytes; longer pieces are merged one by one.


def _packed(functions: np.ndarray) -> np.ndarray:
    """Functions of four states as one byte each, two bits a state."""
    return (functions.astype(np.uint8) << np.array([0, 2, 4, 6], np.uint8)).sum(-1).astype(np.uint8)


_STEP = _packed(TRANSITIONS)
_ALL = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
# _AFTER[f, g]: first f, then g.
_AFTER = _packed(np.take_along_axis(np.repeat(_ALL[None], 256, 0), np.repeat(_ALL[:, None], 256, 1), 2))


def states_before(classes: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before every character, by an associative scan."""
    n = len(classes)
    rows = -(-n // width)
    if rows <= 1:
        width, rows = max(n, 1), 1
    padded = np.full(rows * width, _SAME, np.uint8)
    padded[:n] = classes
    steps = np.ascontiguousarray(_STEP[padded].reshape(rows, width).T)
    whole = np.full(rows, _STEP[_SAME], np.uint8)
    prefixes = np.empty_like(steps)
    for k in range(width):  # every row's prefixes at once
        prefixes[k] = whole
        whole = _AFTER[whole, steps[k]]
    before = np.full(rows, _STEP[_SAME], np.uint8)
    before[1:] = whole[:-1]
    shift = 1
    while shift < rows:  # prefixes of whole rows, in doubling steps
        before[shift:] = _AFTER[before[:-shift], before[shift:]]
        shift *= 2
    return (_AFTER[before[None, :], prefixes] & 3).T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts that are joined by line feeds."""
    n = len(points)
    kind = class_table()[points]
    after = np.concatenate((points[1:], np.full(3, 10, np.uint32)))
    classes = np.full(n, _LETTER, np.uint8)
    classes[kind == OTHER] = _SYMBOL
    classes[points == 32] = _SPACE
    marks = np.flatnonzero(points == 39)
    one, two = after[marks], after[marks + 1]
    classes[marks[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    classes[marks[long]] = _LONG
    state = states_before(classes)

    space = kind == SPACE
    last = np.empty(n, np.uint8)
    last[0], last[1:] = SPACE, kind[:-1]
    begins = kind != last
    joins = np.concatenate(([False], points[:-1] == 32))  # a space before symbols, letters or digits
    begins &= space | ~joins
    begins[1:] |= space[1:] & space[:-1] & ~np.concatenate((space[2:], [True]))  # the last of several
    begins &= state < ONE_LEFT
    whole = np.flatnonzero((state == OPEN) & ((classes == _SHORT) | (classes == _LONG)))
    begins[whole] = True
    ends = whole + 2 + (classes[whole] == _LONG)
    begins[ends[ends < n]] = True
    begins[text_starts[:-1]] = True
    begins[text_starts[1:] - 1] = True
    return np.flatnonzero(begins)


class BytePairs:
    """A vocabulary of byte strings with their ranks."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.uint32)
        pairs = {}
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                a, b = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.uint64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.uint32)
        size = max(self.ranks.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        for token, rank in self.ranks.items():
            self.lengths[rank] = len(token)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        self.bytes = np.zeros(self.starts[-1], np.uint8)
        for token, rank in self.ranks.items():
            self.bytes[self.starts[rank]:self.starts[rank] + len(token)] = np.frombuffer(token, np.uint8)
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or the largest number where none has one."""
        key = left.astype(np.uint64) << np.uint64(32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], np.uint32(0xFFFFFFFF))

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece (little-endian, 32 bits): in every round, every piece
        joins its leftmost pair of the lowest rank."""
        n = len(pieces)
        out: list[bytes] = [b""] * n
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        data = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(n), lengths)
        while True:
            same = owner[1:] == owner[:-1]
            rank = np.full(len(data), 0xFFFFFFFF, np.uint64)
            rank[:-1][same] = self._rank(data[:-1][same], data[1:][same])
            order = rank << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
            first = np.flatnonzero(np.concatenate(([True], ~same)))
            best = np.minimum.reduceat(order, first)
            open_ = (best >> np.uint64(32)) != 0xFFFFFFFF
            ends = np.append(first[1:], len(data))
            for i in np.flatnonzero(~open_).tolist():
                out[owner[first[i]]] = data[first[i]:ends[i]].tobytes()
            if not open_.any():
                return out
            at = (best[open_] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            data[at] = rank[at].astype(np.uint32)
            keep = np.repeat(open_, ends - first)
            keep[at + 1] = False
            data, owner = data[keep], owner[keep]

    def merge_long(self, piece: bytes) -> bytes:
        """What :meth:`merge` gives for one piece, in time that hardly grows faster than its length:
        a heap holds the pairs that can be joined, lowest rank and leftmost first."""
        single = self.single[np.frombuffer(piece, np.uint8)]
        n = len(single)
        ranks = self._rank(single[:-1], single[1:]).astype(np.uint64) << np.uint64(32) | np.arange(n - 1, dtype=np.uint64)
        heap = ranks[ranks >> np.uint64(32) != 0xFFFFFFFF].tolist()
        heapify(heap)
        tokens, before, after = single.tolist(), list(range(-1, n - 1)), list(range(1, n + 1))

        def rank(left: int, right: int) -> int | None:
            return self.pairs.get(tokens[left] << 32 | tokens[right]) if left >= 0 and right < n else None

        while heap:
            lowest, i = divmod(heappop(heap), 1 << 32)
            j = after[i]
            if tokens[i] is None or rank(i, j) != lowest:  # joined with another since
                continue
            tokens[i], tokens[j], after[i] = lowest, None, after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                new = rank(left, right)
                if new is not None:
                    heappush(heap, new << 32 | left)
        return np.array([t for t in tokens if t is not None], "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        for a, b in blocks(texts):
            text, at = joined(texts[a:b])
            starts = piece_starts(code_points(text), at)
            cuts = starts.tolist()
            pieces = [text[i:j] for i, j in zip(cuts, [*cuts[1:], len(text)])]
            if len(self.cache) > _PIECES_KEPT:
                self.cache.clear()
            new = list(set(pieces) - self.cache.keys())
            raw = [p.encode("utf-8", "replace") for p in new]
            whole = [self.ranks.get(p) for p in raw]
            self.cache.update((p, r.to_bytes(4, "little")) for p, r in zip(new, whole) if r is not None)
            long = [i for i, r in enumerate(whole) if r is None and len(raw[i]) > _LONG_PIECE]
            self.cache.update((new[i], self.merge_long(raw[i])) for i in long)
            rest = [i for i, r in enumerate(whole) if r is None and len(raw[i]) <= _LONG_PIECE]
            if rest:
                self.cache.update(zip([new[i] for i in rest], self.merge([raw[i] for i in rest])))
            ids = list(map(self.cache.__getitem__, pieces))
            bounds = np.searchsorted(starts, at).tolist()
            for i, j in zip(bounds, bounds[1:]):
                yield b"".join(ids[i:j - 1])  # the last piece is the line feed between texts

    def offsets(self, ids: bytes) -> np.ndarray:
        """Where each token's bytes begin in the decoded text (and the end)."""
        return np.concatenate(([0], np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])))

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        offsets = self.offsets(ids)
        lengths = self.lengths[tokens]
        at = np.repeat(self.starts[tokens] - offsets[:-1], lengths) + np.arange(offsets[-1])
        return self.bytes[at].tobytes()


_LOADED: dict[int, BytePairs] = {}


def _vocabulary(shared) -> BytePairs:
    """The vocabulary, built once in every Python worker."""
    if shared.id not in _LOADED:
        _LOADED.clear()
        _LOADED[shared.id] = BytePairs(shared.value)
    return _LOADED[shared.id]


class _Shared:
    """A broadcast rank file with a name that workers can keep its tables by."""

    def __init__(self, spark, path: str):
        with open(path, "rb") as f:
            content = f.read()
        self.id = hash(content)
        self._sent = spark.sparkContext.broadcast(content)

    @property
    def value(self) -> bytes:
        return self._sent.value


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``: the tokens of the whole text as little-endian unsigned
    32-bit numbers. Null texts are empty and have no tokens; rows are neither
    dropped nor merged, and other columns are left out. ``ranks_path`` is a
    vocabulary file on the driver (about a megabyte, sent to every executor)."""
    ensure_package_on_executors(docs.sparkSession)
    shared = _Shared(docs.sparkSession, ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(shared)
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                ids = pa.array(pairs.encode(texts[a:b]), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The encoded rows with ``content``, the UTF-8 bytes that their ids stand for,
    and ``token_starts``, where each token begins in them (little-endian, 32 bits),
    so that a range of tokens can be traced to its bytes. Null ids decode to nothing."""
    ensure_package_on_executors(encoded.sparkSession)
    shared = _Shared(encoded.sparkSession, ranks_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(shared)
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                ids = [i or b"" for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.binary()),
                     pa.array([pairs.offsets(i)[:-1].astype("<u4").tobytes() for i in ids], pa.binary())],
                    ["doc_id", "ids", "content", "token_starts"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, content binary, token_starts binary")
