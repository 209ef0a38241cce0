"""Judge document quality without labels: overlapping heuristics, then a trained scorer.

Several heuristic labellers vote good, bad or nothing on every document. How far each
can be trusted is unknown; expectation-maximisation estimates their accuracies from how
they agree and differ over the whole corpus, for which the counts of the vote patterns
suffice. The posterior of each pattern then labels a bounded sample of documents, and a
linear scorer over hashed features learns from it to judge texts as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.textarrays import (LETTER, NUMBER, OTHER, SPACE, Words, blocks, capital_table, class_table,
                                     code_points, joined, mix, text_column)
from citylake.session import ensure_package_on_executors

# Each labeller: what it measures, from which value on the text looks bad, and up to
# which it looks good. Between the two it does not vote.
LABELLERS = (
    ("share of capital letters", 0.30, 0.10),
    ("symbols per word", 0.80, 0.35),
    ("share of words in lines that the text had before", 0.50, 0.10),
    ("share of words that repeat the word before", 0.20, 0.03),
    ("share of word pairs that the text had before", 0.50, 0.30),
    ("runs of the same symbol per word", 0.20, 0.02),
    ("separators standing alone, per word", 0.20, 0.02),
    ("share of digits", 0.30, 0.10),
)
BAD, GOOD, NONE = 0, 1, 2
BUCKETS = 1 << 12


def measures(words: Words) -> np.ndarray:
    """What the labellers measure, a column for each text of a block. The first, capitals,
    is left at zero: the words are in lower case."""
    points, at, kind = words.points, words.text_starts, words.kinds
    total = lambda mask: np.add.reduceat(mask, at[:-1], dtype=np.int32).astype(float)
    count = np.maximum(np.diff(words.offsets), 1)
    symbol = kind == OTHER
    twice = np.concatenate(([False], points[1:] == points[:-1]))
    space = np.concatenate(([True], kind == SPACE, [True]))
    alone = symbol & space[:-2] & space[2:]
    letters = np.maximum(total(kind == LETTER), 1)

    h = words.hashes
    again = np.concatenate(([False], h[1:] == h[:-1])) if len(h) else np.zeros(0, bool)
    again[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    of_words = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[words.offsets])

    # Lines: a hash of each, and whether the same text had it before.
    breaks = np.flatnonzero(points == 10)
    line = np.searchsorted(breaks, words.starts)
    repeated = np.zeros(len(h))
    if len(h):
        first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
        sizes = np.diff(np.append(first, len(h)))
        place = np.arange(len(h)) - np.repeat(first, sizes)
        content = mix(np.add.reduceat(mix(h + place.astype(np.uint64)), first))
        text = np.searchsorted(words.offsets, first, side="right").astype(np.uint64)
        _, which = np.unique(mix(content + text), return_inverse=True)
        again_at = np.ones(len(which), bool)
        again_at[np.unique(which, return_index=True)[1]] = False  # a line's first time is fine
        repeated = np.repeat(again_at, sizes)
    # Pairs of words that the text had before.
    pair = np.zeros(len(h), bool)
    if len(h) > 1:
        text = np.repeat(np.arange(len(count), dtype=np.uint64), np.diff(words.offsets))
        value = mix(h[:-1] * np.uint64(3) + h[1:]) ^ mix(text[1:])
        order = np.argsort(value)
        pair[order[1:]] = value[order][1:] == value[order][:-1]
    return np.stack([np.zeros(len(count)), total(symbol) / count, of_words(repeated) / count, of_words(again) / count,
                     of_words(pair) / count, total(symbol & twice) / count, total(alone) / count,
                     total(kind == NUMBER) / letters])


def _judged(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Words]:
    """Of each text of a block: measures, vote pattern (base three), whether it has a word."""
    words = Words(texts)
    values = measures(words)
    text, at = joined(texts)
    values[0] = np.add.reduceat(capital_table()[code_points(text)], at[:-1], dtype=np.int32) / np.diff(at)
    votes = np.full(values.shape, NONE)
    for k, (_, bad, good) in enumerate(LABELLERS):
        votes[k, values[k] >= bad] = BAD
        votes[k, values[k] <= good] = GOOD
    has = np.diff(words.offsets) > 0
    votes[:, ~has] = BAD
    return values, (votes * 3 ** np.arange(len(LABELLERS))[:, None]).sum(0), has, words


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that texts with each vote pattern are good: each labeller votes
    independently given the truth, with rates that expectation-maximisation fits. It begins
    with labellers that are right more often than not, so the classes keep their meaning."""
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.clip(((votes == GOOD).sum(1) - 3 * (votes == BAD).sum(1) + 1.0) / (len(LABELLERS) + 1), 0.05, 0.95)
    for _ in range(rounds):
        score = np.zeros((2, len(patterns)))
        for c, weight in enumerate((counts * (1 - good), counts * good)):
            score[c] = np.log(weight.sum() + 1)
            for k in range(len(LABELLERS)):
                rate = np.bincount(votes[:, k], weight, 3) + 0.5
                score[c] += np.log(rate / rate.sum())[votes[:, k]]
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def features(values: np.ndarray, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's hashed features and their weights: binned measures, and word shapes
    (length, and the symbols that follow), as shares of its words."""
    points = np.append(words.points, 10)
    following = points[words.ends].astype(np.uint64)
    lengths = np.minimum(words.ends - words.starts, 20).astype(np.uint64)
    shape = (mix(following * np.uint64(64) + lengths) % np.uint64(BUCKETS)).astype(np.int64)
    bins = np.minimum((np.sqrt(np.maximum(values, 0)) * 10).astype(np.int64), 30) + 31 * np.arange(len(values))[:, None]
    bins = (mix(bins.astype(np.uint64) + np.uint64(1 << 40)) % np.uint64(BUCKETS)).astype(np.int64)
    out = []
    for k, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
        at, times = np.unique(shape[a:b], return_counts=True)
        out.append((np.concatenate((at, bins[:, k])), np.concatenate((times / max(1, b - a), np.full(len(values), 0.5)))))
    return out


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic scorer (the last is the bias) for soft labels, by gradient
    descent with a step size of its own for every weight."""
    size = np.array([len(a) for a, _ in rows])
    owner = np.repeat(np.arange(len(rows)), size)
    at = np.concatenate([a for a, _ in rows])
    value = np.concatenate([v for _, v in rows])
    weights, seen = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    # Rare bad texts count as much as good ones.
    share = np.clip(good.mean(), 0.01, 0.99)
    balance = good / share + (1 - good) / (1 - share)
    for _ in range(rounds):
        score = np.bincount(owner, value * weights[at], len(rows)) + weights[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good) / len(rows)
        slope = np.append(np.bincount(at, value * error[owner], BUCKETS), error.sum()) + 1e-5 * weights
        seen += slope ** 2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def fit_quality(docs: DataFrame, sample_rows: int = 20_000) -> np.ndarray:
    """Scorer weights for these documents. Vote patterns are counted over all of them;
    the scorer is fitted on a random sample of about ``sample_rows`` of them, whose
    features (not texts) come to the driver."""
    ensure_package_on_executors(docs.sparkSession)

    def patterns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                total += np.bincount(_judged(texts[a:b])[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pattern", "n"])

    counted = (docs.select("text").mapInArrow(patterns, "pattern long, n long")
               .groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toPandas())
    if not len(counted):
        return np.zeros(BUCKETS + 1)
    good = np.zeros(3 ** len(LABELLERS))
    good[counted.pattern] = posteriors(counted.pattern.to_numpy(), counted.n.to_numpy())
    share = min(1.0, sample_rows / counted.n.sum())

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                values, pattern, _, words = _judged(texts[a:b])
                rows = features(values, words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0].astype(np.int16).tobytes() for r in rows]), pa.array([r[1].astype(np.float32).tobytes() for r in rows]),
                     pa.array(good[pattern])], ["at", "value", "good"])

    chosen = docs.filter(F.expr(f"pmod(xxhash64(doc_id, text, 7), 1000000) < {share * 1e6}")).select("text")
    rows = chosen.mapInArrow(sampled, "at binary, value binary, good double").toPandas()
    if not len(rows):
        return np.zeros(BUCKETS + 1)
    return fit_scorer([(np.frombuffer(a, np.int16).astype(np.int64), np.frombuffer(v, np.float32).astype(float))
                       for a, v in zip(rows["at"], rows["value"])], rows["good"].to_numpy())


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` with ``quality``, from 0 to 1: how likely the whole text is
    good. Texts that are null or have no word get 0. An extra column of that name is replaced."""
    ensure_package_on_executors(docs.sparkSession)
    rest = [c for c in docs.columns if c != "quality"]
    schema = docs.select(F.struct(*rest).alias("doc"), "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                values, _, has, words = _judged(texts[a:b])
                score = np.array([(weights[at] * value).sum() for at, value in features(values, words)]) + weights[-1]
                quality = np.where(has, 1 / (1 + np.exp(-np.clip(score, -50, 50))), 0.0)
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(a, b - a), pa.array(quality)], ["doc", "quality"])

    return schema.mapInArrow(run, f"doc {schema.schema['doc'].dataType.simpleString()}, quality double").select("doc.*", "quality")
