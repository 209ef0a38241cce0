"""Find near-duplicate documents by the distance of their SimHash fingerprints.

Pigeonhole blocks: a fingerprint's 64 bits are cut into seven blocks. Two that differ in at
most four bits agree in at least three whole blocks, so each choice of three blocks is a key
on which they meet; then their distance is counted. Where too many fingerprints share a key,
they meet at a value in the middle instead: two fingerprints differ in at most four bits
exactly if two flipped bits of one and two of the other can make them equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.bytewords import byte_table, word_lists
from citylake.llm.components import connected
from citylake.session import ensure_package_on_executors, materialize

BITS = 64
BLOCKS = 7
DISTANCE = 4
# More fingerprints than this under one key meet at values in the middle.
CROWD = 2000
WORD_BYTES = byte_table(lambda c: c != 32 and not 9 <= c <= 13)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def block_masks(blocks: int = BLOCKS, distance: int = DISTANCE) -> list[int]:
    """Masks of every choice of blocks that fingerprints within the distance must share."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(block, blocks - distance)]


def _fingerprints(size: int):
    from xxhash import xxh64_intdigest

    def bit_counts(words: list[bytes]) -> tuple[int, np.ndarray]:
        """The number of shingles of some words, and how many of their hashes have each bit."""
        text = b" ".join(words)
        length = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(length + 1) - 1
        starts, ends = (ends - length).tolist(), ends[min(size, len(words)) - 1:].tolist()
        hashes = np.fromiter((xxh64_intdigest(text[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return len(ends), bits.sum(0, dtype=np.int64)

    def fingerprint(text: str) -> int:
        total, bits, last = 0, np.zeros(BITS, np.int64), []
        for words in word_lists(text.encode(), WORD_BYTES):
            words = last + words
            last = words[-size + 1:] if size > 1 else []
            # Fewer words than a shingle wait for the next piece; at the end they are one shingle.
            if len(words) >= size:
                n, more = bit_counts(words)
                total, bits = total + n, bits + more
        if last and not total:
            total, bits = bit_counts(last)
        return int(np.packbits(2 * bits > total, bitorder="little").view(np.int64)[0])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each text: a bit is set if over half of
    the XXH64 hashes (seed 42) of its shingles of ``size`` words have it.

    Words are what white space separates, with A-Z in lower case. Fewer words than ``size``
    are one shingle; without words (or text) the fingerprint is 0.
    """
    ensure_package_on_executors(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints(size), "doc_id long, fingerprint long")


def _first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first of ``n`` items that each one is connected with by the links (a, b)."""
    root = np.arange(n)
    while len(a):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _close(distance: int, crowd: int):
    """Links between the fingerprints of each key (rows sorted by key): each fingerprint with
    the first one it is connected with. Those of crowded keys come back without a partner."""

    def links(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        size = np.unique(key, return_counts=True)[1]
        crowded = np.repeat(size > crowd, size)
        alone, key, value = value[crowded], key[~crowded], value[~crowded]
        left, right, k = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1
        while len(a := np.flatnonzero(key[k:] == key[:-k])):
            a = a[np.bitwise_count((value[a] ^ value[a + k]).view(np.uint64)) <= distance]
            left.append(a)
            right.append(a + k)
            k += 1
        root = _first_linked(len(key), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate((value[linked], alone))),
             pa.concat_arrays([pa.array(value[root[linked]]), pa.nulls(len(alone), pa.int64())])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value = np.zeros((2, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.concatenate((key, batch.column("key").to_numpy()))
            value = np.concatenate((value, batch.column("fingerprint").to_numpy()))
            last = int(np.argmax(key == key[-1]))  # the last key may go on
            crowded = len(key) - last > crowd
            done = len(key) if crowded else last
            yield links(key[:done], value[:done])
            # Of a crowded key, enough rows stay to know it again; they come back once more.
            keep = len(key) - crowd - 1 if crowded else last
            key, value = key[keep:], value[keep:]
        yield links(key, value)

    return run


def close_fingerprints(found: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect exactly those distinct fingerprints that are connected by
    steps of at most four differing bits."""
    keys = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask)))
                               for k, mask in enumerate(block_masks())]))
    met = materialize(found.select(keys.alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
                      .mapInArrow(_close(DISTANCE, crowd), "a long, b long"), "fingerprint_links")
    flips = [_signed(sum(1 << bit for bit in bits)) for n in range(DISTANCE // 2 + 1) for bits in combinations(range(BITS), n)]
    middle = F.explode(F.transform(F.lit(flips).cast("array<long>"), lambda flip: F.col("a").bitwiseXOR(flip)))
    crowded = met.filter("b is null").select("a").distinct().select("a", middle.alias("middle"))
    # At most as many fingerprints as there are flips share a value in the middle.
    least = F.min("a").over(Window.partitionBy("middle"))
    return met.filter("b is not null").union(crowded.select("a", least.alias("b")).filter("a != b")).distinct()


def group_by_fingerprint(docs: DataFrame, size: int = 4, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that the document reaches over fingerprints with at most four differing bits.

    One row for each row of ``docs``; other columns are ignored. Documents without words
    share fingerprint 0 and are linked like any others. Rows without an id take part, but
    never name a component.
    """
    signed = materialize(fingerprints(docs, size), "fingerprints")
    found = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    roots = connected(close_fingerprints(found, crowd))
    classes = found.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(names, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
