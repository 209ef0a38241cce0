"""Find benchmark items inside documents.

Every stretch of a document that is as long as an item gets a SimHash fingerprint of
its word shingles, from running sums, and is looked up among the fingerprints of items
of that length; a document with fewer words than an item is one stretch. The fingerprints are cut into one block more than the allowed number of
differing bits, so any two within that radius agree in a whole block: looking up each
block finds them all. What is found is compared exactly, by weighted Jaccard similarity
of the shingles. Stretches without any shingle of the benchmark cannot be similar to an
item and are not looked up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from citylake.llm.textarrays import Words, blocks, mix, powers, text_column
from citylake.session import ensure_package_on_executors

BITS = 64
ITEMS_BYTES = 32 << 20


def radius_for(threshold: float) -> int:
    """How many bits may differ where texts are at least ``threshold`` similar: the mean, by the angle
    between their shingle counts, and almost three standard deviations (18 for 0.8)."""
    share = math.acos(2 * threshold / (1 + threshold)) / math.pi
    return min(BITS - 1, round(BITS * share + 2.9 * math.sqrt(BITS * share * (1 - share))))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, wherever texts begin."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k, weight in enumerate(powers(size)):
        total += hashes[k:k + n] * weight
    return mix(total)


def _bits(values: np.ndarray) -> np.ndarray:
    """Each hash as 64 votes, plus or minus one."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


class Items:
    """Benchmark items of one length in words, indexed by blocks of their fingerprints."""

    def __init__(self, length: int, size: int, ids: list, words: list[np.ndarray], radius: int):
        self.radius = radius
        self.length, self.size, self.ids = length, min(size, length), ids
        self.shingles = [_runs(w, self.size) for w in words]
        self.prints = np.concatenate([_fingerprints(_bits(s).sum(0)[None]) for s in self.shingles])
        self.counts = [Counter(s.tolist()) for s in self.shingles]
        edges = np.linspace(0, BITS, radius + 2).astype(int)
        self.cuts = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.tables = []
        for shift, mask in self.cuts:
            part = self.prints >> shift & mask
            order = np.argsort(part, kind="stable")
            self.tables.append((part[order], order))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (print, item) within the radius."""
        found = []
        for (shift, mask), (parts, order) in zip(self.cuts, self.tables):
            part = prints >> shift & mask
            a, b = np.searchsorted(parts, part), np.searchsorted(parts, part, side="right")
            which = np.repeat(np.arange(len(prints)), b - a)
            place = np.arange(len(which)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + np.repeat(a, b - a)
            item = order[place]
            close = np.bitwise_count(prints[which] ^ self.prints[item]) <= self.radius
            found.append(which[close] * len(self.ids) + item[close])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.ids), pairs % len(self.ids)


class Benchmark:
    """The items, by their length in words; items without words are left out."""

    def __init__(self, rows: list[tuple], size: int, threshold: float):
        words = Words([text or "" for _, text in rows])
        by_length: dict[int, list] = {}
        for (item, _), a, b in zip(rows, words.offsets, words.offsets[1:]):
            if b > a:
                by_length.setdefault(int(b - a), []).append((item, words.hashes[a:b]))
        self.items = [Items(n, size, *map(list, zip(*found)), radius_for(threshold)) for n, found in sorted(by_length.items())]
        self.known = {}
        for size in {i.size for i in self.items}:
            values = np.unique(np.concatenate([s for i in self.items if i.size == size for s in i.shingles]))
            table = np.zeros(1 << 22, bool)
            table[values & np.uint64((1 << 22) - 1)] = True
            self.known[size] = (table, values)

    def search(self, texts: list[str], threshold: float) -> Iterator[tuple[int, object, float, int, int]]:
        """(text, item, similarity, first word, words) of each item's best place in each text."""
        words = Words(texts)
        hits, runs = {}, {}
        for size, (table, values) in self.known.items():
            runs[size] = _runs(words.hashes, size)
            at = np.flatnonzero(table[runs[size] & np.uint64((1 << 22) - 1)])
            hits[size] = at[np.isin(runs[size][at], values)]
        best: dict[tuple, tuple] = {}

        def compare(t: int, p: int, n: int, items: Items, i: int) -> None:
            """Keep the stretch of ``n`` shingles from word ``p`` on if none before it is as similar to the item."""
            common = sum((Counter(runs[items.size][p:p + n].tolist()) & items.counts[i]).values())
            similarity = common / (n + items.length - items.size + 1 - common)
            if similarity >= threshold and similarity > best.get((t, items.ids[i]), (0,))[0]:
                best[t, items.ids[i]] = (similarity, p - int(words.offsets[t]), n + items.size - 1)

        for items in self.items:
            at = hits[items.size]
            if not len(at):
                continue
            span = items.length - items.size + 1  # shingles of an item
            # A similar stretch has this many of an item's shingles, so few come before its first.
            least = 2 * threshold / (1 + threshold) * span - 1e-9
            enough = np.searchsorted(at, at + span) - np.arange(len(at)) >= least
            start = np.unique(np.maximum(at[enough][:, None] - np.arange(int(span - least) + 1), 0))
            text = np.searchsorted(words.offsets, start, side="right") - 1
            inside = start + items.length <= words.offsets[text + 1]
            start, text = start[inside], text[inside]
            for a in range(0, len(start), 4096):
                first = start[a:a + 4096]
                lead, near = np.unique(first[:, None] + np.arange(span), return_inverse=True)
                sums = np.concatenate((np.zeros((1, BITS), np.int32), np.cumsum(_bits(runs[items.size][lead]), axis=0, dtype=np.int32)))
                near = near.reshape(-1, span)
                which, item = items.near(_fingerprints(sums[near[:, -1] + 1] - sums[near[:, 0]]))
                for w, i in zip(which.tolist(), item.tolist()):
                    compare(int(text[a + w]), int(first[w]), span, items, i)
            # Texts with fewer words than the item count as a whole.
            start, count = words.offsets[:-1], np.diff(words.offsets) - items.size + 1
            enough = np.searchsorted(at, start + count) - np.searchsorted(at, start) >= threshold * span - 1e-9
            short = np.flatnonzero(enough & (count > 0) & (count < span))
            for a in range(0, len(short), 4096):
                whole = short[a:a + 4096]
                votes = [_bits(runs[items.size][p:p + n]).sum(0) for p, n in zip(start[whole], count[whole])]
                which, item = items.near(_fingerprints(np.array(votes)))
                for t, i in zip(whole[which].tolist(), item.tolist()):
                    compare(t, int(start[t]), int(count[t]), items, i)
        for (t, item), found in best.items():
            yield t, item, *found


def _indexes(benchmark: DataFrame, size: int, threshold: float) -> Iterator[Benchmark]:
    """The benchmark in parts of bounded size, each small enough to send to every executor."""
    total = benchmark.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = -(-total // ITEMS_BYTES)
    for k in range(parts):
        part = benchmark.filter(F.expr(f"pmod(xxhash64(item_id, text), {parts}) = {k}"))
        yield Benchmark([tuple(r) for r in part.select("item_id", "text").distinct().collect()], size, threshold)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` for every
    document and item of which it has a stretch at least ``threshold`` similar; the most
    similar stretch counts, the first of equals. Stretches are as long as the item, or the
    whole document if that has fewer words.

    Words are runs of letters and digits in lower case. Items with fewer than ``size``
    words must occur word for word; null texts and texts without words match nothing.
    """
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    kind = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, item_id {kind.simpleString()}, similarity double, first_word long, n_words long"
    types = [to_arrow_type(kind), pa.float64(), pa.int64(), pa.int64()]
    found = spark.createDataFrame([], schema)
    for part in _indexes(benchmark, size, threshold):
        index = spark.sparkContext.broadcast(part)

        def run(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, ids = text_column(batch), batch.column("doc_id").to_pylist()
                for a, b in blocks(texts):
                    rows = list(index.value.search(texts[a:b], threshold))
                    if rows:
                        text, *rest = zip(*rows)
                        yield pa.RecordBatch.from_arrays([pa.array([ids[a + t] for t in text], pa.int64()), *map(pa.array, rest, types)],
                                                         ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text has no stretch similar to a benchmark item."""
    ensure_package_on_executors(docs.sparkSession)
    for part in _indexes(benchmark, size, threshold):
        index = docs.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = text_column(batch)
                clean = np.ones(len(texts), bool)
                for a, b in blocks(texts):
                    clean[[a + t for t, *_ in index.value.search(texts[a:b], threshold)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
