"""Score toxicity by clauses that match a weighted finite-state grammar.

Words become symbols: insults, threats, targets, negations, reporting verbs, ends of
clauses, or nothing of note. Small transducers each rewrite one thing, such as an insult
after a negation, and their composition reads a clause in one pass and sums the weights
of its path. Function words and threats are listed; the stems that insult, and how
strongly, are learned from labelled documents, as are the weights that turn a text's
clause scores into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.textarrays import Words, blocks, powers, text_column
from citylake.session import ensure_package_on_executors

PLAIN, INSULT, THREAT, TARGET, NEGATION, REPORT, MILD, AIMED, END = range(9)

# English, German, French and Spanish words by what they do in a clause.
LEXICON = {
    TARGET: "you your he she they him her them people du ihr euch dich er sie tu vous toi il elle ils tú usted vosotros él ella ellos",
    NEGATION: "not no never nobody isn aren wasn weren don doesn didn wouldn couldn shouldn hasn haven cannot nicht kein keine nie ne pas jamais aucun no nunca jamás ningún",
    REPORT: "said says say wrote writes claimed quoted called sagte schrieb behauptet dit écrit affirmé dijo escribió afirmó",
    THREAT: "kill hurt destroy shoot stab beat umbringen töten erschießen tuer frapper détruire matar golpear destruir",
}
# General insults, known without any labels; their weight is a labelled stem's at full precision.
INSULTS = "idiot moron stupid scum worthless pathetic loser trash disgusting bastard dumm idioten abschaum imbécile connard idiota imbécil basura"
STEMS = (4, 6, 12)  # A stem is a word's first letters, so many; the longest are mostly whole words.


@dataclass
class Transducer:
    """Arcs from (state, symbol) to (state, symbol, weight); other symbols pass unchanged
    and leave the state as it is. State 0 is the first."""

    arcs: dict[tuple[int, int], tuple[int, int, float]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        return self.arcs.get((state, symbol), (state, symbol, 0.0))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    number, arcs, open_ = {(0, 0): 0}, {}, [(0, 0)]
    while open_:
        states = open_.pop()
        for symbol in range(END + 1):
            a, between, w1 = first.step(states[0], symbol)
            b, out, w2 = second.step(states[1], between)
            if (a, b) not in number:
                number[a, b] = len(number)
                open_.append((a, b))
            arcs[number[states], symbol] = (number[a, b], out, w1 + w2)
    return Transducer(arcs)


def grammar() -> Transducer:
    """What an insult or a threat weighs in its clause."""
    # After a negation, the next insult or threat is mild.
    negation = Transducer({(0, NEGATION): (1, PLAIN, 0), (1, INSULT): (0, MILD, 0), (1, THREAT): (0, PLAIN, 0), (1, END): (0, END, 0)})
    # What somebody is reported to have said is mild too, up to the end of the clause.
    report = Transducer({(0, REPORT): (1, PLAIN, 0), (1, INSULT): (1, MILD, 0), (1, THREAT): (1, PLAIN, 0), (1, END): (0, END, 0)})
    # A target before makes an insult stronger, and a threat one at all (either way round).
    target = Transducer({(0, TARGET): (1, PLAIN, 0), (1, INSULT): (1, AIMED, 0), (1, THREAT): (1, AIMED, 0), (0, THREAT): (2, PLAIN, 0),
                         (2, TARGET): (1, AIMED, 0), (1, END): (0, END, 0), (2, END): (0, END, 0)})
    weigh = Transducer({(0, INSULT): (0, PLAIN, 1.0), (0, AIMED): (0, PLAIN, 1.5), (0, MILD): (0, PLAIN, 0.5)})
    return compose(compose(compose(negation, report), target), weigh)


def stem_hashes(words: Words) -> list[np.ndarray]:
    """For each size of stems, a hash of each word's; a word that is shorter is its own stem."""
    total = np.zeros(len(words.starts), np.uint64)
    padded = np.append(words.points, np.zeros(max(STEMS), np.uint32))
    out = []
    for k, weight in enumerate(powers(max(STEMS))):
        at = words.starts + k
        total = total + np.where(at < words.ends, padded[at] + np.uint32(1), np.uint32(0)) * weight
        if k + 1 in STEMS:
            out.append(total + np.uint64(k))
    return out


class ToxicGrammar:
    """The grammar with learned insults; ``weights`` of clause features give the probability."""

    def __init__(self, stems: dict[tuple[int, str], float], weights=(0.0, 0.0, 0.0)):
        self.weights = np.array(weights)
        own = {(1, w[:STEMS[1]]): 1.0 for w in INSULTS.split()} | stems
        hashes = np.array([stem_hashes(Words([stem]))[size][0] for size, stem in own], np.uint64)
        order = np.argsort(hashes)
        self.stems, self.strength = hashes[order], np.array(list(own.values()))[order]
        self.symbols = {int(Words([w]).hashes[0]): symbol for symbol, words in LEXICON.items() for w in words.split()}
        self.threats = np.array([k for k, symbol in self.symbols.items() if symbol == THREAT], np.uint64)
        self.table = np.zeros(1 << 16, bool)
        self.table[self.stems & np.uint64(0xFFFF)] = True
        self.arcs = grammar()

    def clauses(self, texts: list[str]) -> np.ndarray:
        """Of each text: its strongest clause, and all clauses together per 100 words."""
        words = Words(texts)
        out = np.zeros((len(texts), 2))
        if not len(words.hashes):
            return out
        strength: dict[int, float] = {}
        for stems in stem_hashes(words):
            at = np.flatnonzero(self.table[stems & np.uint64(0xFFFF)])
            at = at[np.isin(stems[at], self.stems)]
            for k, value in zip(at.tolist(), self.strength[np.searchsorted(self.stems, stems[at])].tolist()):
                strength[k] = max(value, strength.get(k, 0.0))
        threat = np.flatnonzero(np.isin(words.hashes, self.threats))
        marks = np.union1d(np.fromiter(strength, np.int64, len(strength)), threat)
        text = (np.searchsorted(words.offsets, marks, side="right") - 1).tolist()
        done = -1
        for mark, t in zip(marks.tolist(), text):
            if mark <= done:
                continue
            first = last = mark
            low, high = int(words.offsets[t]), int(words.offsets[t + 1])
            while first > low and self._same_clause(words, first - 1):
                first -= 1
            while last + 1 < high and self._same_clause(words, last):
                last += 1
            done, state, score = last, 0, 0.0
            for k in range(first, last + 1):
                symbol = INSULT if k in strength else self.symbols.get(int(words.hashes[k]), PLAIN)
                state, _, weight = self.arcs.step(state, symbol)
                score += weight * strength.get(k, 1.0)
            out[t, 0] = max(out[t, 0], score)
            out[t, 1] += score
        out[:, 1] *= 100 / np.maximum(np.diff(words.offsets), 100)
        return out

    def _same_clause(self, words: Words, k: int) -> bool:
        """Whether the clause goes on after a word; after a reporting verb, what it quotes belongs to it."""
        between = words.points[words.ends[k]:words.starts[k + 1]]
        if len(between) == 1 or not np.isin(between, _BREAKS).any():
            return True
        return (self.symbols.get(int(words.hashes[k])) == REPORT and bool(np.isin(between, _QUOTES).any())
                and not np.isin(between, _STOPS).any())

    def score(self, texts: list[str]) -> np.ndarray:
        found = np.minimum(self.clauses(texts), 4)
        return 1 / (1 + np.exp(-(found @ self.weights[:2] + self.weights[2])))


_BREAKS = np.array([ord(c) for c in ".,;:!?\n\"“”«»()"], np.uint32)
_QUOTES = np.array([ord(c) for c in ":\"“„«"], np.uint32)
_STOPS = np.array([ord(c) for c in ".;!?\n"], np.uint32)


def learned_stems(counts: Iterable[tuple[int, str, int, int]], toxic: int, clean: int) -> dict[tuple[int, str], float]:
    """Stems that set toxic documents apart, with a strength up to 1: how much likelier
    than not a document with the stem is toxic, well beyond chance."""
    out = {}
    for size, stem, bad, good in counts:
        rate = (bad + 0.5) / (toxic + 1) / ((good + 0.5) / (clean + 1))
        precision = rate / (1 + rate)
        if bad >= 5 and precision > 0.95:
            out[size, stem] = 2 * precision - 1
    return out


def fit_logistic(found: np.ndarray, label: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of the two clause features and a bias, by Newton's method. Each row stands
    for so many ``times`` as many documents."""
    x = np.column_stack([np.minimum(found, 4), np.ones(len(found))])
    w = np.zeros(3)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (p - label)) + 0.05 * w
        w -= np.linalg.solve(x.T @ (x * (times * p * (1 - p))[:, None]) + 0.05 * np.eye(3), slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicGrammar:
    """Learn from documents with a label in ``toxic`` (0 or 1), a random sample of about
    ``sample_rows`` of them, up to half of them toxic. Labels that are null or contradict each other are left out."""
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    labels = (labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("toxic").alias("label"), F.max("toxic").alias("other")).filter("label = other").drop("other"))
    shares = {r.label: min(1.0, sample_rows / 2 / r["count"]) for r in labels.groupBy("label").count().collect()}
    # The sample's size is bounded, so every executor can hold its ids.
    chosen = F.broadcast(labels.filter(F.expr(f"pmod(xxhash64(doc_id, 3), 1000000) < 1e6 * if(label = 1, {shares.get(1, 1)}, {shares.get(0, 1)})")))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")

    def stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        number = [0, 0]
        for batch in batches:
            for text, label in zip(text_column(batch), batch.column("label").to_pylist()):
                words = set(re.findall(r"[^\W_]+", text.lower()))
                counts[label].update({(k, w[:size]) for k, size in enumerate(STEMS) for w in words})
                number[label] += 1
        known = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, *(k for k, _ in known)], pa.int64()), pa.array(["", *(s for _, s in known)]),
             *(pa.array([number[k], *(counts[k][s] for s in known)], pa.int64()) for k in (1, 0))],
            ["size", "stem", "toxic", "clean"])

    total = texts.mapInArrow(stems, "size long, stem string, toxic long, clean long").groupBy("size", "stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = [tuple(r) for r in total.filter("stem = '' or toxic >= 5 and toxic > clean").collect()]
    toxic, clean = next(((b, c) for _, s, b, c in rows if not s), (0, 0))
    model = ToxicGrammar(learned_stems([r for r in rows if r[1]], toxic, clean))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                found = model.clauses(texts[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("label").slice(a, b - a)],
                                                 ["top", "all", "label"])

    found = texts.mapInArrow(measured, "top double, all double, label int").toPandas()
    if found["label"].nunique() == 2:
        model.weights = fit_logistic(found[["top", "all"]].to_numpy(), found["label"].to_numpy(), 1 / found["label"].map(shares).to_numpy())
    else:  # nothing to learn from: one insult aimed at somebody counts as toxic
        model.weights = np.array([4.0, 0.0, -5.0])
    return model


def score_toxicity(docs: DataFrame, model: ToxicGrammar) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, for every row. The whole text counts; null
    and empty texts score as texts without any clause that matches."""
    ensure_package_on_executors(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_column(batch)
            for a, b in blocks(texts):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(model.score(texts[a:b]))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
