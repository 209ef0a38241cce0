"""Remove passages that an earlier document has too, byte by byte.

A byte goes if it is covered by a string of ``length`` bytes that also begins in a
document with a smaller ``doc_id``. Documents are compared in three steps that
never bring all text or one group of copies together:

1. Every string of ``length`` bytes chooses an anchor, the 16 bytes inside it with
   the smallest hash. Equal strings choose equal anchors, so only strings whose
   anchor occurs in several documents can repeat.
2. The strings of one such anchor lie next to each other and are sent as one
   excerpt. A bucket of documents sends each different excerpt once, with its
   smallest ``doc_id``, so thousands of copies cost no more than a few.
3. The excerpts that share anchors are put in suffix order; equal strings are then
   neighbours with a long enough common prefix, and the smallest ``doc_id`` among
   them owns the string. All other documents lose it.

Where a passage stands in very many documents, the strings across its edges share an
anchor but differ. Strings of such a crowded anchor are sent one by one and meet by
their own hash instead, so they spread over all groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.suffixes import common_prefixes, leading_words, suffix_order
from citylake.llm.textarrays import mix, powers
from citylake.session import ensure_package_on_executors

ANCHOR_BYTES = 16
BUCKET_BYTES = 8 << 20
_BLOCK_BYTES = 1 << 17
_SORT_BYTES = 1 << 20
CROWD = 1 << 15  # excerpts of one anchor that are still sorted together
_CROWDED = 1 << 30
_NO_ID = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)
_SHARES = "bucket long, source int, share binary"


@dataclass
class Excerpts:
    """Runs of strings with one anchor: where the first begins, how many there are,
    the anchor's hash, a hash of the run's bytes and the text it lies in."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray


@lru_cache(maxsize=4)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2^64 and their inverses, from the power 0 on."""
    base = int(powers(1)[0])
    tables = (np.full(n + 1, factor, np.uint64) for factor in (base, pow(base, -1, 1 << 64)))
    up, down = (np.concatenate((np.ones(1, np.uint64), np.multiply.accumulate(t))) for t in tables)
    return up, down


def _spans_hash(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes, whatever its place, from running sums of byte * p^i."""
    return mix((sums[start + size] - sums[start]) * inverse[start] + size.astype(np.uint64))


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_spans_hash` needs of the bytes."""
    up, down = _power_tables(1 << len(data).bit_length())
    values = data + np.uint64(1)
    values *= up[:len(data)]
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values))), down


def find_excerpts(data: np.ndarray, ends: np.ndarray, length: int) -> Excerpts:
    """The excerpts of texts that lie one after the other in ``data``; ``ends``: where each ends."""
    n = len(data)
    windows = n - length + 1
    if windows <= 0:
        return Excerpts(*(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64)))
    # The eight bytes from each position as a number; an anchor is two of them.
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    words = np.empty(n + 8 & ~7, np.uint64)
    for k in range(8):
        words[k::8] = np.frombuffer(padded, np.uint64, len(words) // 8, k)
    grams = words[:n - 15] * powers(2)[1]
    grams += words[8:n - 7]
    grams *= powers(1)[0]
    low = grams & ~_LOW
    low |= np.arange(len(grams), dtype=np.uint64)  # ties: the leftmost
    span, size = length - ANCHOR_BYTES + 1, 1
    while size * 2 <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:windows], low[span - size:span - size + windows])
    anchor = (low & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:windows]
    inside = np.arange(windows) + length <= ends[text]
    first = np.flatnonzero(inside & np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1])))
    after = np.concatenate(([0], np.cumsum(inside)))
    count = np.diff(np.append(after[first], after[-1]))
    return Excerpts(first, count, mix(grams[anchor[first]]), _spans_hash(*_running_sums(data), first, count + length - 1), text[first])


class _Bucket:
    """The documents of one bucket, with their excerpts found in bounded blocks."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.ids = np.array([_NO_ID if i is None else i for i in table.column("doc_id").to_pylist()], np.int64)
        self.texts = [(t or "").encode("utf-8", "replace") for t in table.column("text").to_pylist()]
        # Blocks of texts: the first, the one after the last, their bytes and excerpts.
        self.parts: list[tuple[int, int, np.ndarray, Excerpts]] = []
        first = 0
        while first < len(self.texts):
            last, size = first, 0
            while last < len(self.texts) and (last == first or size + len(self.texts[last]) <= _BLOCK_BYTES):
                size += len(self.texts[last])
                last += 1
            data = np.frombuffer(b"".join(self.texts[first:last]), np.uint8)
            ends = np.cumsum([len(t) for t in self.texts[first:last]])
            found = find_excerpts(data, ends, length)
            found.text = found.text + first
            self.parts.append((first, last, data, found))
            first = last

    def all(self, name: str) -> np.ndarray:
        return np.concatenate([getattr(e, name) for *_, e in self.parts] or [np.zeros(0, np.int64)])

    def shared(self, replies: pa.Table, shares: int) -> tuple[np.ndarray, Excerpts]:
        """The excerpts with shared anchors, and the block of each. Strings of crowded
        anchors are excerpts of their own, with their hash as anchor."""
        source, anchor = replies.column("source").to_numpy(), self.all("anchor")
        shared = _is_shared(anchor, replies.filter(pa.array(source < _CROWDED)), shares)
        crowded = np.zeros(len(anchor), bool)
        if (source >= _CROWDED).any():
            crowded = _is_shared(anchor, replies.filter(pa.array(source >= _CROWDED)), shares)
        found, before = [], 0
        for _, _, data, e in self.parts:
            rows = np.flatnonzero(shared[before:before + len(e.start)])
            alone = crowded[before:before + len(e.start)][rows]
            before += len(e.start)
            times = np.where(alone, e.count[rows], 1)
            which, alone = np.repeat(rows, times), np.repeat(alone, times)
            start = e.start[which] + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
            own = Excerpts(start, np.where(alone, 1, e.count[which]), e.anchor[which], e.content[which], e.text[which])
            if alone.any():
                own.content[alone] = own.anchor[alone] = _spans_hash(*_running_sums(data), start[alone], np.full(alone.sum(), self.length))
            found.append(own)
        return (np.repeat(np.arange(len(found)), [len(e.start) for e in found]),
                Excerpts(*(np.concatenate([getattr(e, f.name) for e in found]) for f in fields(Excerpts))))


def _share(anchor: np.ndarray, shares: int) -> np.ndarray:
    return ((anchor & _LOW) % np.uint64(shares)).astype(np.int64)


def _dealt(key: int, share: np.ndarray, **columns: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """The columns' values as one packed row for each share."""
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order], prepend=-1, append=-1)) if len(order) else []
    for a, b in zip(cuts, cuts[1:]):
        rows = order[a:b]
        yield int(share[rows[0]]), key, b"".join([len(rows).to_bytes(8, "little"), *(c[rows].tobytes() for c in columns.values())])


def _unpacked(share: bytes, *types) -> tuple[list[np.ndarray], bytes]:
    n, at, out = int.from_bytes(share[:8], "little"), 8, []
    for kind in types:
        size = n * np.dtype(kind).itemsize
        out.append(np.frombuffer(share[at:at + size], kind))
        at += size
    return out, share[at:]


def _rows(rows, names=("bucket", "source", "share")) -> pa.Table:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary()))], list(names))


def _anchors(length: int, shares: int):
    """Each bucket's different anchors, packed by share. A byte tells about how many different
    excerpts each has, as a power of two; its highest bit marks those of several documents."""

    def run(table: pa.Table) -> pa.Table:
        bucket = _Bucket(table.combine_chunks(), length)
        anchor, content, ids = bucket.all("anchor"), bucket.all("content"), bucket.ids[bucket.all("text")]
        if not len(anchor):
            return _rows([])
        order = np.lexsort((content, anchor))
        anchor, content, ids = anchor[order], content[order], ids[order]
        new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
        first = np.flatnonzero(new)
        different = np.add.reduceat((new | np.concatenate(([True], content[1:] != content[:-1]))).astype(np.int64), first)
        several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        about = np.log2(different).astype(np.uint8) | several.astype(np.uint8) << np.uint8(7)
        anchor = anchor[first]
        return _rows(_dealt(table.column("bucket")[0].as_py(), _share(anchor, shares),
                            anchor=(anchor >> np.uint64(32)).astype(np.uint32), about=about))

    return run


def _shared_anchors(crowd: int):
    """Tell every bucket which of its anchors occur in several documents, and which of
    those have more than about ``crowd`` excerpts."""

    def run(table: pa.Table) -> pa.Table:
        share = table.column("bucket")[0].as_py()
        sources = table.column("source").to_pylist()
        parts = [_unpacked(s, np.uint32, np.uint8)[0] for s in table.column("share").to_pylist()]
        anchor, about = (np.concatenate([p[k] for p in parts]) for k in range(2))
        values, which, times = np.unique(anchor, return_inverse=True, return_counts=True)
        shared = times > 1
        shared[which[about >= 128]] = True
        crowded = shared & (np.bincount(which, np.exp2(about & 127)) > crowd)
        cuts = np.cumsum([0, *(len(p[0]) for p in parts)])
        return _rows((source, share + mark, p[0][chosen[which[a:b]]].tobytes())
                     for mark, chosen in ((0, shared), (_CROWDED, crowded)) if chosen.any()
                     for source, p, a, b in zip(sources, parts, cuts, cuts[1:]) if chosen[which[a:b]].any())

    return run


def _is_shared(anchor: np.ndarray, replies: pa.Table, shares: int) -> np.ndarray:
    """Which anchors a bucket was told to be shared."""
    known = [np.frombuffer(s, np.uint32).astype(np.uint64) | np.uint64(k % _CROWDED << 32)
             for k, s in zip(replies.column("source").to_pylist(), replies.column("share").to_pylist())]
    known = np.sort(np.concatenate([*known, np.full(1, np.iinfo(np.uint64).max)]))
    own = anchor >> np.uint64(32) | _share(anchor, shares).astype(np.uint64) << np.uint64(32)
    return known[np.searchsorted(known, own)] == own


def _first_of_each(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Of equal contents, the one with the smallest id; places in order of content."""
    order = np.lexsort((ids, content))
    return order[np.concatenate(([True], content[order][1:] != content[order][:-1]))] if len(order) else order


def _excerpts(length: int, shares: int):
    """Each bucket's different excerpts with shared anchors, packed by share."""

    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return _rows([])
        bucket, out = _Bucket(table.combine_chunks(), length), []
        part, e = bucket.shared(replies, shares)
        ids, content, anchor, start, count = bucket.ids[e.text], e.content, e.anchor, e.start, e.count
        keep = _first_of_each(content, ids)
        share = _share(anchor[keep], shares)
        keep = keep[np.argsort(share, kind="stable")]
        share = _share(anchor[keep], shares)
        cuts = np.flatnonzero(np.diff(share, prepend=-1, append=-1)) if len(keep) else []
        key = table.column("bucket")[0].as_py()
        for a, b in zip(cuts, cuts[1:]):
            rows = keep[a:b]
            texts = [bucket.parts[p][2][s:s + c].tobytes()
                     for p, s, c in zip(part[rows].tolist(), start[rows].tolist(), (count[rows] + length - 1).tolist())]
            out.append((int(share[a]), key, b"".join(
                [len(rows).to_bytes(8, "little"), ids[rows].tobytes(), anchor[rows].tobytes(), content[rows].tobytes(),
                 count[rows].astype(np.uint8).tobytes(), *texts])))
        return _rows(out)

    return run


def owners(data: np.ndarray, count: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For excerpts that lie one after the other: a mask of the strings, first in the
    lowest bit, that no excerpt with a smaller id has."""
    starts = np.cumsum(count + length - 1) - (count + length - 1)
    owner = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = starts[owner] + within
    wanted = np.zeros(len(data), bool)
    wanted[at] = True
    of = np.zeros(len(data), np.int64)
    of[at] = np.arange(len(at))
    words = leading_words(data, length + 8)
    order = suffix_order(data, wanted, words, length)
    same = common_prefixes(order, words, length) >= length
    string = of[order]
    first = np.flatnonzero(~same)
    least = np.minimum.reduceat(ids[owner[string]], first) if len(first) else ids[:0]
    owned = ids[owner[string]] == np.repeat(least, np.diff(np.append(first, len(order))))
    mask = np.zeros(len(count), np.uint64)
    mine = string[owned]
    np.bitwise_or.at(mask, owner[mine], np.uint64(1) << within[mine].astype(np.uint64))
    return mask


def _owned_strings(length: int):
    """Tell every bucket which strings of its excerpts belong to its own documents."""

    def run(table: pa.Table) -> pa.Table:
        share = table.column("bucket")[0].as_py()
        parts = [_unpacked(s, np.int64, np.uint64, np.uint64, np.uint8) for s in table.column("share").to_pylist()]
        source = np.repeat(np.arange(len(parts)), [len(p[0][0]) for p in parts])
        ids, anchor, content, count = (np.concatenate([p[0][k] for p in parts]) for k in range(4))
        count = count.astype(np.int64)
        data = np.frombuffer(b"".join(p[1] for p in parts), np.uint8)
        sizes = count + length - 1
        starts = np.cumsum(sizes) - sizes
        # Of equal excerpts only the first document's can own strings. Anchors are independent
        # of each other, so a share is sorted in bounded parts.
        least = _first_of_each(content, ids)
        pieces = -(-int(sizes[least].sum()) // _SORT_BYTES)
        piece = ((anchor[least] >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)).astype(np.int64)
        mask = np.zeros(len(ids), np.uint64)
        for k in range(pieces):
            rows = least[piece == k]
            if len(rows):
                size = sizes[rows]
                at = np.repeat(starts[rows] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                mask[rows] = owners(data[at], count[rows], ids[rows], length)
        first = least[np.searchsorted(content[least], content)]
        mask = np.where(ids == ids[first], mask[first], np.uint64(0))
        out = []
        for k, key in enumerate(table.column("source").to_pylist()):
            rows = np.flatnonzero((source == k) & (mask > 0))
            if len(rows):
                out.append((key, -1 - share, content[rows].tobytes() + mask[rows].tobytes()))
        return _rows(out)

    return run


def _kept(length: int, shares: int):
    """Each document's bytes without those that belong to documents before it."""

    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        bucket = _Bucket(table.combine_chunks(), length)
        source = replies.column("source").to_numpy()
        told = replies.filter(pa.array(source >= 0))
        owned = [np.frombuffer(s, np.uint64).reshape(2, -1) for s in replies.filter(pa.array(source < 0)).column("share").to_pylist()]
        owned = np.concatenate(owned or [np.zeros((2, 0), np.uint64)], axis=1)
        owned = owned[:, np.argsort(owned[0])]
        part, e = bucket.shared(told, shares)
        content, ids = e.content, bucket.ids[e.text]
        least = _first_of_each(content, ids)
        strings = np.zeros(len(ids), np.uint64)  # each excerpt's own strings, as bits
        if owned.shape[1] and len(ids):
            at = np.minimum(np.searchsorted(owned[0], content[least]), owned.shape[1] - 1)
            found = np.where(owned[0][at] == content[least], owned[1][at], np.uint64(0))
            first = np.searchsorted(content[least], content)
            strings = np.where(ids == ids[least][first], found[first], np.uint64(0))
        out = []
        for k, (first, last, data, _) in enumerate(bucket.parts):
            rows = np.arange(*np.searchsorted(part, (k, k + 1)))
            which = np.repeat(rows, e.count[rows])
            within = np.arange(len(which)) - np.repeat(np.cumsum(e.count[rows]) - e.count[rows], e.count[rows])
            gone = (strings[which] >> within.astype(np.uint64)) & np.uint64(1) == 0
            at = e.start[which][gone] + within[gone]
            cover = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + length, minlength=len(data) + 1)
            uncovered = np.cumsum(cover[:-1]) == 0
            a = 0
            for text in bucket.texts[first:last]:
                keep = uncovered[a:a + len(text)]
                out.append((len(text), int(len(keep) - keep.sum()),
                            int((~keep[1:] & keep[:-1]).sum() + (len(keep) > 0 and not keep[0])), data[a:a + len(text)][keep].tobytes()))
                a += len(text)
        columns = list(zip(*out))
        return pa.table([table.column("rest"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                        ["rest", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def whole_characters(column: str) -> Column:
    """UTF-8 bytes as text, without the bytes of characters that a cut left incomplete."""
    # In Latin-1 every byte is one character, so patterns can look at bytes.
    whole = (r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
             r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")
    kept = F.regexp_replace(F.decode(column, "ISO-8859-1"), f"({whole})|[\\x80-\\xFF]", "$1")
    return F.decode(F.encode(kept, "ISO-8859-1"), "UTF-8")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The rows of ``docs`` with ``kept``, the UTF-8 bytes of the text that remain,
    instead of ``text``, and with ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs). ``length`` is 32 to 79 bytes.

    Whole texts count; strings are judged on the input, and matches never cross
    documents. Null texts are empty. Rows with the same ``doc_id`` don't take bytes
    from each other; rows without one come after all others. Of extra columns with
    the names of the new ones, the new ones remain.
    """
    if not 32 <= length <= 79:
        raise ValueError("length must be 32 to 79 bytes")
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    shares = 4 * buckets  # excerpts overlap, so together they can be longer than the texts
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    rest = [c for c in docs.columns if c != "text" and c not in new]
    rows = docs.select(F.struct(*rest).alias("rest"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.expr(f"pmod(xxhash64(doc_id, text), {buckets}L)").alias("bucket"))
    by_bucket = lambda: rows.groupBy("bucket")
    anchors = by_bucket().applyInArrow(_anchors(length, shares), _SHARES)
    told = anchors.groupBy("bucket").applyInArrow(_shared_anchors(CROWD), _SHARES)
    excerpts = by_bucket().cogroup(told.groupBy("bucket")).applyInArrow(_excerpts(length, shares), _SHARES)
    owned = excerpts.groupBy("bucket").applyInArrow(_owned_strings(length), _SHARES)
    schema = f"rest {rows.schema['rest'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    kept = by_bucket().cogroup(told.union(owned).groupBy("bucket")).applyInArrow(_kept(length, shares), schema)
    return kept.select("rest.*", *new)
