"""Join near-duplicate documents by the Jaccard similarity of their word shingles.

Chosen-path join: in every run, documents meet others that share a sampled shingle
(the one with the smallest hash under that run's function). Where many do, they are
split again by a further sampled shingle, and so on; small buckets are compared
pair by pair. Runs are repeated until a pair at the threshold is missed with no more
than the stated probability.

Comparisons inside buckets use short sketches and only decide which documents belong
to one candidate group. All members of a group are then compared exactly, each with
each, in blocks of bounded size. What leaves a task is one row per document, never
one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.components import connected
from citylake.llm.textarrays import Words, blocks, groups, mix, powers, shingles, text_column
from citylake.session import ensure_package_on_executors, materialize

LEVELS = 4
SKETCH = 32
BUCKET_ROWS = 1000
BLOCK_DOCS = 1000
BLOCK_BYTES = 16 << 20


def runs_for(recall: float, threshold: float, depth: int = LEVELS) -> int:
    """How many runs find a pair at the threshold with probability ``recall`` where
    buckets had to be split down to ``depth`` sampled shingles."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** depth))


def _sampled(values: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """Each document's smallest hash under ``n`` functions."""
    factors = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).reshape(2, n) | np.uint64(1)
    out = np.empty((n, len(first)), np.uint64)
    for k in range(n):
        h = values * factors[0, k]
        out[k] = np.minimum.reduceat((h ^ (h >> np.uint64(32))) * factors[1, k], first)
    return out


def _signatures(size: int, runs: int):
    """Per document: a hash of its words, sketch and the path of every run and level."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                words = Words(texts[a:b])
                values, at = shingles(words, size)
                has = np.flatnonzero(np.diff(at))
                node = np.zeros(b - a, np.int64)
                sketch = np.zeros((2, b - a), np.int64)
                paths = np.zeros((b - a, runs * LEVELS), np.int64)
                if len(has):
                    counts = np.diff(words.offsets)[has]
                    first = words.offsets[:-1][has]
                    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    node[has] = mix(np.add.reduceat(words.hashes * powers(counts.max())[place], first)
                                    + counts.astype(np.uint64)).view(np.int64)
                    least = _sampled(values, at[:-1][has], max(SKETCH, runs * LEVELS))
                    shift = (np.arange(SKETCH // 2, dtype=np.uint64) * np.uint64(4))[:, None]
                    for k in range(2):
                        part = mix(least[k * SKETCH // 2:(k + 1) * SKETCH // 2]) & np.uint64(15)
                        sketch[k, has] = np.bitwise_or.reduce(part << shift).view(np.int64)
                    for r in range(runs):
                        path = np.full(len(has), r, np.uint64)
                        for level in range(LEVELS):
                            path = mix(path * powers(1)[0] + least[r * LEVELS + level])
                            paths[has, r * LEVELS + level] = path.view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(b - a + 1, dtype=np.int32) * runs * LEVELS, paths.ravel())
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("row_key"), pa.array(list(map(len, texts[a:b])), pa.int64()),
                     pa.array(node, mask=node == 0), pa.array(sketch[0]), pa.array(sketch[1]), lists],
                    ["doc_id", "row_key", "size", "node", "s1", "s2", "paths"])

    return run


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items is connected with by the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _alike(s1: np.ndarray, s2: np.ndarray, a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    """Whether at least ``least`` of the sketches' parts are equal."""
    differ = np.zeros(len(a), np.int64)
    for s in (s1, s2):
        x = s[a] ^ s[b]
        x |= x >> np.uint64(2)
        x |= x >> np.uint64(1)
        differ += np.bitwise_count(x & np.uint64(0x1111111111111111))
    return SKETCH - differ >= least


_KEYS = [f"k{k}" for k in range(LEVELS)]


def _bucket_links(threshold: float, level: int):
    """Compare the documents of each bucket (rows sorted by the level's path, then node);
    link each one with the first that it is connected with, which is the smallest node.
    Rows of buckets with too many for that come back as they are, for the next level. After
    the last level, such a bucket becomes one candidate group."""
    agree = threshold + (1 - threshold) / 16
    least = math.floor(SKETCH * agree - 4 * math.sqrt(SKETCH * agree * (1 - agree)))
    key, last = f"k{level}", level == LEVELS - 1

    def packed(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)] + [none] * (2 + LEVELS), ["node", "b", "s1", "s2", *_KEYS])

    def links(table: pa.Table) -> pa.RecordBatch:
        path, node, s1, s2 = (table.column(c).to_numpy() for c in (key, "node", "s1", "s2"))
        s1, s2 = s1.view(np.uint64), s2.view(np.uint64)
        left, right, k = [], [], 1
        while len(a := np.flatnonzero(path[k:] == path[:-k])):
            a = a[_alike(s1, s2, a, a + k, least)]
            left.append(a)
            right.append(a + k)
            k += 1
        root = _joined(len(path), np.concatenate(left), np.concatenate(right)) if left else np.arange(len(path))
        rows = np.flatnonzero(root != np.arange(len(path)))
        return packed(node[rows], node[root[rows]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        large, first = None, None  # the path of a bucket that is too large, and its first node

        def deal(rows: pa.RecordBatch) -> pa.RecordBatch:
            return packed(rows.column("node").to_numpy(), np.full(rows.num_rows, first)) if last else rows

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            path = batch.column(key).to_numpy()
            cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
            if held and held[-1].column(key)[0].as_py() != path[0]:
                yield links(pa.Table.from_batches(held))
                held = []
            start = 0  # whole small buckets from here on are compared together
            for a, b in zip(cuts, cuts[1:]):
                before = sum(h.num_rows for h in held) if not a else 0
                if path[a] == large or before + b - a > BUCKET_ROWS:
                    if a > start:
                        yield links(pa.Table.from_batches([*held, batch.slice(start, a - start)]))
                        held = []
                    if path[a] != large:
                        large, first = path[a], (held[0] if held else batch.slice(a)).column("node")[0].as_py()
                    yield from map(deal, [*held, batch.slice(a, b - a)])
                    held, start = [], b
            if start < cuts[-2]:
                yield links(pa.Table.from_batches([*held, batch.slice(start, cuts[-2] - start)]))
                held, start = [], cuts[-2]
            if start < len(path):  # the last bucket may go on
                held.append(batch.slice(start))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def common_shingles(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    keep = times[which] > 1
    owner, which = owner[keep], number[which[keep]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(which[-1]) + 1 if len(which) else 0, columns):
        a, b = np.searchsorted(which, [first, first + columns])
        has = np.zeros((len(sets), min(columns, int(which[-1]) + 1 - first)), np.float32)
        has[owner[a:b], which[a:b] - first] = 1
        common += has @ has.T
    return common


def _exact_links(size: int, threshold: float):
    """Compare all documents of each block (rows sorted by block) by their whole texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "block"):
            node, first = np.unique(table.column("node").to_numpy(), return_index=True)
            texts = table.column("text").take(pa.array(first)).to_pylist()
            copies, part = (table.column(c).to_numpy()[first] for c in ("copies", "part"))
            sets = []
            for a, b in blocks(texts):
                values, at = shingles(Words(texts[a:b]), size)
                sets += [np.unique(values[i:j]) for i, j in zip(at, at[1:])]
            common = common_shingles(sets)
            lengths = np.fromiter(map(len, sets), np.int64, len(sets))
            linked = common >= threshold * (lengths[:, None] + lengths - common) - 1e-9
            np.fill_diagonal(linked, False)
            if table.column("cross")[0].as_py():
                linked &= part[:, None] != part
            root = _joined(len(node), *np.nonzero(np.triu(linked)))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[root]), pa.array(linked @ copies)], ["a", "b", "links"])

    return run


def join_similar(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest ``doc_id`` that the document is connected
    with), ``n_copies`` (documents with the same words, itself included) and ``n_links``
    (other documents that are at least ``threshold`` similar), a row for each row of ``docs``;
    also ``row_key`` (a hash of id and text) and ``class_key``, to tell rows apart where ids
    are null or repeated.

    Words are runs of letters and digits in lower case; texts with fewer than ``size``
    are one shingle. Texts without words are like no other: they have no class key and
    are a class of their own. Rows without an id take part, but never name a class.
    """
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    runs = runs_for(recall, threshold)
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    signed = materialize(rows.mapInArrow(
        _signatures(size, runs),
        "doc_id long, row_key long, size long, node long, s1 long, s2 long, paths array<long>"), "signatures")
    nodes = materialize(signed.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "row_key")).alias("pick"), F.min("doc_id").alias("least"), F.count("*").alias("copies"),
        F.max("size").alias("size"), F.first("s1").alias("s1"), F.first("s2").alias("s2"), F.first("paths").alias("paths")), "nodes")

    steps = ", ".join(f"paths[r * {LEVELS} + {k}] as k{k}" for k in range(LEVELS))
    paths = nodes.select("node", F.lit(None).cast("long").alias("b"), "s1", "s2",
                         F.expr(f"inline(transform(sequence(0, {runs - 1}), r -> struct({steps})))"))
    links = []
    for level, key in enumerate(_KEYS):
        dealt = materialize(paths.repartition(key).sortWithinPartitions(key, "node")
                            .mapInArrow(_bucket_links(threshold, level), paths.schema), "buckets")
        links.append(dealt.filter("b is not null").select(F.col("node").alias("a"), "b"))
        paths = dealt.filter("b is null")
        if paths.isEmpty():
            break
    candidates = connected(reduce(DataFrame.union, links))

    joined = candidates.join(nodes.select("node", "pick", "copies", "size"), "node")
    parts = joined.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS),
                                                  F.ceil(F.sum("size") / BLOCK_BYTES)).alias("parts"))
    joined = joined.join(parts, "root").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
    wanted = materialize(joined.select("node", "copies", "part", "root", "parts", "pick.*"), "candidates")
    blocks_of = F.explode(F.expr("transform(sequence(0, parts - 1), x -> struct(least(part, x) as i, greatest(part, x) as j))"))
    compared = (wanted.withColumn("ij", blocks_of)
                .select("node", "copies", "part", "row_key", F.xxhash64("root", "ij").alias("block"),
                        F.expr("ij.i != ij.j").alias("cross"))
                # Broadcasting would only do for small corpora; texts move in the same way at every size.
                .hint("merge").join(rows.select("row_key", "text"), "row_key")
                .select("block", "node", "copies", "part", "cross", "text")
                .repartition("block").sortWithinPartitions("block")
                .mapInArrow(_exact_links(size, threshold), "a long, b long, links long"))
    compared = materialize(compared, "compared")
    roots = compared.select(F.col("a").alias("node"), F.col("b").alias("root"))
    if not wanted.filter("parts > 1").isEmpty():  # classes may reach over several blocks
        roots = connected(compared)
    links_of = compared.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    classes = (nodes.select("node", "least", "copies").join(roots, "node", "left").join(links_of, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    names = classes.groupBy("root").agg(F.min("least").alias("class_id"))
    classes = classes.join(names, "root").select("node", "root", "class_id", "copies", "links")
    return (signed.select("doc_id", "row_key", "node").join(classes, "node", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("copies", F.lit(1)).alias("n_copies"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    "row_key", F.col("root").alias("class_key")))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of every class the document with
    the smallest ``doc_id`` stays (one row of it, if it is repeated)."""
    found = join_similar(docs, **options).filter("doc_id <=> class_id or class_key is null")
    # A first document that was stored with several texts, or without an id: one of its rows.
    named = found.filter("class_key is not null").groupBy("class_key").agg(F.min("row_key").alias("row_key"))
    chosen = named.select("row_key").union(found.filter("class_key is null").select("row_key").distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")
