"""Near-duplicate classes against a comparison of all pairs."""

import random
import re

import pytest

from citylake.llm.components import connected
from citylake.llm.similar import LEVELS, join_similar, keep_one_of_each, runs_for


def sets_of(rows, size=5):
    for _, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        yield {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    line = " ".join(words[:9])
    rows = [(1, None), (2, ""), (2, "..."), (None, "one two"), (4, "One, two"), (5, "one two three")]
    doc = 10
    for _ in range(60):
        base = rng.choices(words, k=rng.randint(6, 120))
        for _ in range(rng.choice([1, 1, 1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((doc, " ".join(copy) + (" " + line if rng.random() < 0.3 else "")))
            doc += 1
    return rows + rows[:30]


@pytest.mark.parametrize("small", [False, True])
def test_classes_and_links(spark, monkeypatch, small):
    if small:  # forces further splits, large groups and comparisons over several blocks
        monkeypatch.setattr("citylake.llm.similar.BUCKET_ROWS", 3)
        monkeypatch.setattr("citylake.llm.similar.BLOCK_DOCS", 4)
    rows = made_up_rows()
    sets = list(sets_of(rows))
    root = list(range(len(rows)))
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    least = {}
    for (doc, _), r in zip(rows, root):
        if doc is not None:
            least[r] = min(doc, least.get(r, doc))
    want = sorted((d or -1, (least.get(r) if s else d) or -1, n) for (d, _), r, n, s in zip(rows, root, links, sets))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "DOC_ID")
    got = join_similar(docs.withColumnRenamed("DOC_ID", "doc_id")).collect()
    assert sorted((r.doc_id or -1, r.class_id or -1, r.n_links) for r in got) == want


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (2, "other words", "c"), (5, "", "d"), (6, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    assert sorted(r.node for r in keep_one_of_each(docs).collect()) == ["b", "c", "d"] + ["e"]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.range(200).selectExpr("id * 7 % 201 a", "(id + 1) * 7 % 201 b")
    assert {r.root for r in connected(edges).collect()} == {0}


def test_runs_reach_the_recall_in_buckets_split_at_every_level():
    missed = (1 - 0.8 ** LEVELS) ** runs_for(0.999, 0.8)
    assert missed <= 0.001
