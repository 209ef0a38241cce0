"""Predict languages, also of texts that mix several.

The script of a word narrows the languages it can be in. Each word then gets a score
per language from its letter sequences, and the Viterbi algorithm labels spans: it finds
the best sequence of languages over the whole text, at a price for every switch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.textarrays import LETTER, Words, blocks, mix, text_column
from citylake.session import ensure_package_on_executors

# First code points of scripts, in order; what lies between belongs to the one before.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "other Indic", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan",
    0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1300: "other", 0x1E00: "Latin",
    0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other",
    0xAC00: "Hangul", 0xD800: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han",
}
NAMES = list(dict.fromkeys(SCRIPTS.values()))
_FIRST = np.array(list(SCRIPTS), np.uint32)
_NUMBER = np.array([NAMES.index(n) for n in SCRIPTS.values()])
BUCKETS = 1 << 16
SWITCH = 12.0
_BLOCK = 4 << 20


def scripts_of(points: np.ndarray) -> np.ndarray:
    return _NUMBER[np.searchsorted(_FIRST, points, side="right") - 1]


def sequences(words: Words) -> np.ndarray:
    """A bucket for each character with the two before it."""
    p = words.points.astype(np.uint64)
    value = p << np.uint64(42)
    value[1:] |= p[:-1] << np.uint64(21)
    value[2:] |= p[:-2]
    return (mix(value) >> np.uint64(48)).astype(np.int64)


def best_path(scores: np.ndarray, offsets: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best sequence of columns for each text's rows of ``scores``, all texts at
    once: a step looks at one word of every text that is long enough."""
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    first, counts = offsets[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")  # texts with a word at each step
    path = np.zeros(len(scores), np.int32)
    came = np.zeros(scores.shape, np.int32)
    total = scores[first[:active[0]]].copy() if longest else scores
    columns = np.arange(scores.shape[1], dtype=np.int32)
    last = np.zeros(len(counts), np.int32)
    for step in range(1, longest + 1):
        n = int(active[step]) if step < longest else 0
        if n < len(total):
            last[n:len(total)] = total[n:].argmax(1)
            total = total[:n]
        if n:
            at = first[:n] + step
            best = total.argmax(1)
            jump = total[np.arange(n), best][:, None] - switch
            stay = total >= jump
            came[at] = np.where(stay, columns, best[:, None])
            total = np.where(stay, total, jump) + scores[at]
    for step in range(longest - 1, -1, -1):
        n = int(active[step])
        at = first[:n] + step
        path[at] = last[:n]
        last[:n] = came[at, last[:n]]
    return path


class LanguageModel:
    """Letter sequences and scripts of known languages."""

    def __init__(self, names: list[str], sequence_counts: np.ndarray, script_counts: np.ndarray):
        self.names = names
        rate = sequence_counts + 0.1
        logs = np.log(rate / rate.sum(1, keepdims=True))
        # Only how languages differ matters.
        self.scores = (logs - logs.mean(0)).astype(np.float32)
        share = script_counts / np.maximum(script_counts.sum(1, keepdims=True), 1)
        allowed = share >= 0.01
        allowed[:, ~allowed.any(0)] = True  # a script of no known language excludes none
        self.excluded = np.where(allowed, 0, -50).astype(np.float32).T

    def spans(self, texts: list[str]) -> tuple[Words, np.ndarray]:
        """The words of the texts, and the number of each one's language."""
        words = Words(texts)
        if not len(words.starts):
            return words, np.zeros(0, np.int32)
        bucket = sequences(words)
        edges = np.column_stack([words.starts, words.ends + 1]).ravel()  # with the character behind it
        edges[-1] = min(edges[-1], len(bucket) - 1)
        scores = np.stack([np.add.reduceat(s[bucket], edges[:-1])[::2] for s in self.scores], 1)
        return words, best_path(scores + self.excluded[scripts_of(words.points[words.starts])], words.offsets)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language with most letters in each text, and its share of them."""
        words, path = self.spans(texts)
        letters = np.concatenate(([0], np.cumsum(words.kinds == LETTER)))
        letters = letters[words.ends] - letters[words.starts]
        text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        n = len(self.names)
        found = np.bincount(text * n + path, letters, len(texts) * n).reshape(-1, n)
        total = found.sum(1)
        best = found.argmax(1)
        names = [self.names[b] if t else "und" for b, t in zip(best.tolist(), total.tolist())]
        return names, np.where(total > 0, found.max(1) / np.maximum(total, 1), 0.0)


def fit_languages(docs: DataFrame, sample_rows: int = 20_000) -> LanguageModel | None:
    """Learn from documents with a language in ``lang``, a random sample of about
    ``sample_rows`` of them; None if there are none."""
    ensure_package_on_executors(docs.sparkSession)
    known = docs.filter("lang is not null").select("doc_id", "lang")
    languages = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not languages:
        return None
    names = sorted(languages)
    # Rare languages are sampled as densely as leaves every language an equal part.
    part = sample_rows / len(names)
    share = F.create_map(*(F.lit(x) for k, n in languages.items() for x in (k, min(1.0, part / n) * 1e6)))
    chosen = (docs.filter("lang is not null")
              .filter(F.expr("pmod(xxhash64(doc_id, text, 5), 1000000)") < share[F.col("lang")]).select("lang", "text"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            texts, lang = text_column(batch), np.array(batch.column("lang").to_pylist())
            for name in set(lang.tolist()):
                own = [texts[i] for i in np.flatnonzero(lang == name)]
                total = sums.setdefault(name, np.zeros(BUCKETS + len(NAMES), np.int64))
                for a, b in blocks(own):
                    words = Words(own[a:b])
                    letters = words.kinds == LETTER
                    near = letters | np.concatenate(([False], letters[:-1]))  # and what follows a word
                    total[:BUCKETS] += np.bincount(sequences(words)[near], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(scripts_of(words.points[letters]), minlength=len(NAMES))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["lang", "counts"])

    total = np.zeros((len(names), BUCKETS + len(NAMES)), np.int64)
    # The sample is small whatever the corpus, so a few tasks count it.
    for row in chosen.repartition(8).mapInArrow(counted, "lang string, counts binary").toLocalIterator():
        total[names.index(row.lang)] += np.frombuffer(row.counts, np.int64)
    return LanguageModel(names, total[:, :BUCKETS], total[:, BUCKETS:])


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1: the language's share of the letters)
    for every row. Only the whole text is looked at; it is ``und`` if it is null or has no
    letter, or if no language is known."""
    ensure_package_on_executors(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts, _BLOCK):
                names, score = model.predict(texts[a:b]) if model else (["und"] * (b - a), np.zeros(b - a))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(names, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
