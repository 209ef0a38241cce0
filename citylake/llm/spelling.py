"""Group the spelling variants of a corpus's words.

Trie-node pairs: every beginning of a word is a node of a trie, every ending a node of a trie
of reversed words, and each node has a number. A word is a pair of nodes at each of its
positions; with one letter skipped it is another pair. Words that differ by one replaced
letter share a pair with a skip; a word with one letter more shares its pair with a skip with
the other's pair without. So neighbours meet by joining integers, never by comparing words.

A node's number is a 64-bit hash of its path: every task gives it the same number without
asking others. A wrong neighbour would need two equal numbers at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.bytewords import byte_table, word_lists
from citylake.llm.components import connected
from citylake.llm.textarrays import blocks, mix
from citylake.session import ensure_package_on_executors, materialize

# In Latin-1, where each letter is one byte: a-z and the letters from C0 on.
LETTER_BYTES = byte_table(lambda c: 97 <= c <= 122 or c >= 0xC0)
BLOCK_WORDS = 200_000
# How a pair of nodes comes from a word. Of equal letters in a row, skipping the first one
# stands for all when words of different lengths are compared.
WHOLE, SKIPPED, SKIPPED_AGAIN = 0, 1, 2


def _counts(shortest: int, limit: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in found if len(w) >= shortest]
            counts = [n for w, n in found.items() if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                # What Latin-1 lacks becomes a question mark, which is no letter.
                for words in word_lists((text or "").encode("latin-1", "replace"), LETTER_BYTES):
                    found.update(words)
                if len(found) >= limit:
                    yield packed()
                    found.clear()
        yield packed()

    return run


def count_words(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and how often it occurs (``n``): runs of the letters a-z and U+00C0 to U+00FF,
    A-Z in lower case, with at least ``shortest`` letters and ``least`` occurrences."""
    ensure_package_on_executors(docs.sparkSession)
    found = docs.select("text").mapInArrow(_counts(shortest, BLOCK_WORDS), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _node_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of trie nodes of each numbered word, with and without a skipped letter."""
    for batch in batches:
        words, numbers = batch.column("word").to_pylist(), batch.column("number").to_numpy()
        for a, b in blocks(words):
            length = np.fromiter(map(len, words[a:b]), np.int64, b - a)
            letters = np.frombuffer("".join(words[a:b]).encode("latin-1"), np.uint8).astype(np.int64)
            start = np.cumsum(length) - length
            place = np.arange(len(letters)) - np.repeat(start, length)
            left = np.repeat(length, length) - place - 1
            # A node's number is the sum of its letters' hashes, each with its place on the path.
            sums = []
            for salt, steps in ((1, place), (2, left)):
                hashed = mix((steps * 1024 + letters * 4 + salt).astype(np.uint64))
                sums.append(np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashed, dtype=np.uint64))))
            at = np.arange(len(letters))
            first, end = np.repeat(start, length), np.repeat(start + length, length)
            before = sums[0][at] - sums[0][first]
            here, after = sums[1][end] - sums[1][at], sums[1][end] - sums[1][at + 1]
            again = (place > 0) & (letters == np.roll(letters, 1))
            number = np.repeat(numbers[a:b], length)
            whole = sums[0][start + length] - sums[0][start]  # the pair behind the last letter
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((before, before, whole)).view(np.int64)),
                 pa.array(np.concatenate((after, here, np.zeros(b - a, np.uint64))).view(np.int64)),
                 pa.array(np.concatenate((number, number, numbers[a:b]))),
                 pa.array(np.concatenate((np.where(again, SKIPPED_AGAIN, SKIPPED), np.full(len(letters) + b - a, WHOLE))).astype(np.int8))],
                ["prefix", "suffix", "number", "kind"])


def _near(prefix: np.ndarray, suffix: np.ndarray, number: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that meet another one at a pair of nodes (rows sorted by pair), how many they
    meet there, and the smallest number among those."""
    pair = np.cumsum((prefix != np.roll(prefix, 1)) | (suffix != np.roll(suffix, 1)))
    n, best, k = np.zeros(len(number), np.int64), np.full(len(number), np.iinfo(np.int64).max), 1
    # A pair has at most one whole word, and one word for each letter that can be skipped.
    while len(a := np.flatnonzero(pair[k:] == pair[:-k])):
        both = (kind[a] != WHOLE) & (kind[a + k] != WHOLE)
        a = a[both | (kind[a] + kind[a + k] == SKIPPED)]
        b = a + k
        n[a], best[a] = n[a] + 1, np.minimum(best[a], number[b])
        n[b], best[b] = n[b] + 1, np.minimum(best[b], number[a])
        k += 1
    return number[n > 0], n[n > 0], best[n > 0]


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(c) for c in _near(*rows)], ["number", "n_near", "best"])
    held = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.int8)]
    for batch in batches:
        if batch.num_rows:
            rows = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            done = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))  # the last pair may go on
            yield packed([c[:done] for c in rows])
            held = [c[done:] for c in rows]
    yield packed(held)


def near_words(numbered: DataFrame) -> DataFrame:
    """For each ``number`` of a word with neighbours, how many it has (``n_near``) and the
    smallest of their numbers (``best``). Neighbours differ by exactly one inserted, deleted
    or replaced letter."""
    ensure_package_on_executors(numbered.sparkSession)
    pairs = numbered.select("word", "number").mapInArrow(_node_pairs, "prefix long, suffix long, number long, kind byte")
    return (pairs.repartition("prefix", "suffix").sortWithinPartitions("prefix", "suffix")
            .mapInArrow(_meetings, "number long, n_near long, best long")
            .groupBy("number").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))


def group_spellings(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of ``docs`` (text; null has none) with the form each is a variant of.

    ``word``; ``form``: its most frequent neighbour (ties: the first in code-point order), if
    that occurs at least ``ratio`` times as often, else null; ``root``: the last form on the way
    from form to form, the word itself if it has none; ``n``, ``n_near`` and ``form_n``:
    occurrences, neighbours, and the form's occurrences. See :func:`count_words` for what
    counts as a word; other columns are ignored, repeated rows count again.
    """
    # Numbers follow the order in which forms are preferred, so the best neighbour has the smallest.
    numbered = materialize(count_words(docs, shortest, least).orderBy(F.desc("n"), "word")
                           .select("word", "n", F.monotonically_increasing_id().alias("number")), "words")
    other = numbered.select(F.col("number").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = materialize(near_words(numbered).join(other, "best").join(numbered.select("number", "n"), "number")
                       .withColumn("takes", F.col("form_n") >= ratio * F.col("n")), "near_words")
    takes = near.filter("takes")
    # A form always has a smaller number, so the smallest one connected with a word is its root.
    roots = connected(takes.select(F.col("number").alias("a"), F.col("best").alias("b"))).join(
        numbered.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root").select(
        F.col("node").alias("number"), "root_word")
    return (numbered.join(near.select("number", "n_near"), "number", "left")
            .join(takes.select("number", "form", "form_n"), "number", "left").join(roots, "number", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
