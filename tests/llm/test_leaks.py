"""Benchmark items found in documents, against a comparison of every stretch."""

import random
from collections import Counter

from citylake.llm.leaks import drop_leaks, find_leaks


def expected(docs, items, threshold):
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, wanted in items:
            wanted = (wanted or "").lower().split()
            size, best = min(5, len(wanted)), 0
            cut = lambda w: Counter(tuple(w[k:k + size]) for k in range(len(w) - size + 1))
            # A document with fewer words than the item is compared as a whole.
            for k in range(max(1, len(words) - len(wanted) + 1) if wanted else 0):
                a, b = cut(words[k:k + len(wanted)]), cut(wanted)
                best = max(best, (a & b).total() / (a | b).total())
            if best >= threshold:
                yield doc, item, round(best, 9)


def test_same_items_as_comparing_every_stretch(spark):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(8, 60)))) for k in range(40)]
    items += [(50, None), (51, ""), (52, "w1 w2"), (53, items[0][1]), (54, "same " * 12)]
    docs = [(1, None), (2, ""), (3, "same " * 40), (4, "w5 W1 w2"), (None, items[3][1])]
    for k in range(150):
        parts = rng.choices(words, k=rng.randint(0, 80))
        for _ in range(rng.choice([0, 1, 2])):
            passage = rng.choice(items[:40])[1].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                passage[rng.choice([0, -1, rng.randrange(len(passage))])] = rng.choice(words)
            at = rng.randint(0, len(parts))
            parts[at:at] = passage
        docs.append((k + 10, " ".join(parts)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id int, text string")
    want = set(expected(docs, items, 0.8))
    got = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in find_leaks(frame, bench).collect()}
    assert got == want and len(want) > 100
    clean = {r.doc_id for r in drop_leaks(frame, bench).collect()}
    assert clean == {d for d, _ in docs} - {d for d, *_ in want}
    assert find_leaks(frame, bench.limit(0)).count() == 0 and drop_leaks(frame.limit(0), bench).count() == 0


def test_items_that_lack_words_at_an_end(spark):
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices([f"w{j}" for j in range(400)], k=50))) for k in range(30)]
    docs = []
    for k, text in items:
        words = text.split()
        docs += [(10 * k + n, " ".join(words[n // 2:50 - (n + 1) // 2])) for n in range(10)]
        docs.append((1000 + k, " ".join(words[:30])))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = find_leaks(frame, bench).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in found} == set(expected(docs, items, 0.8))
    assert {r.doc_id: r.n_words for r in found} == {10 * k + n: 50 - n for k in range(30) for n in range(10)}
    assert {r.doc_id for r in drop_leaks(frame, bench).collect()} == {1000 + k for k in range(30)}
    loose = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in find_leaks(frame, bench, 0.5).collect()}
    assert loose == set(expected(docs, items, 0.5)) and {r[0] for r in loose} >= {1000 + k for k in range(30)}
