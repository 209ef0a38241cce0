"""Fingerprints and their groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from citylake.llm import bytewords, simhash


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots_of(values, distance=4):
    """The first value that each one is connected with, over all pairs."""
    root = list(range(len(values)))
    while True:
        new = [min(root[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= distance) for v in values]
        if new == root:
            return root
        root = new


def made_up_rows():
    rng = random.Random(8)
    words = [f"wort{k}é" for k in range(300)] + ["A", "bC", " ", "\x1c"]
    rows = [(3, None), (2, " \t\n"), (9, ""), (4, "one TWO"), (5, "ONE\ttwo"), (None, "one two"), (6, "a b c d"), (6, "other words here")]
    for doc in range(10, 60):
        base = rng.choices(words, k=rng.randint(3, 150))
        for copy in range(rng.choice([1, 1, 3])):
            rows.append((doc * 10 + copy, "  ".join(base)))
            base[rng.randrange(len(base))] = rng.choice(words)
    return rows


@pytest.mark.parametrize("piece", [1 << 22, 30])
def test_groups_equal_all_pairs(spark, monkeypatch, piece):
    """Once with whole texts, once with texts read in tiny pieces."""
    monkeypatch.setattr(bytewords.word_lists, "__defaults__", (piece,))
    rows = made_up_rows()
    prints = [plain_fingerprint(text) for _, text in rows]
    root = roots_of(prints)
    least = {r: min(doc for (doc, _), s in zip(rows, root) if s == r and doc is not None) for r in root}
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string").repartition(3)
    found = simhash.group_by_fingerprint(docs).collect()
    expected = [(doc, f"{p:016x}", least[r]) for (doc, _), p, r in zip(rows, prints, root)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("crowd", [2000, 3])
def test_links_connect_what_is_close(spark, crowd):
    """Made-up fingerprints around a few centres; tiny crowds must meet in the middle."""
    rng = random.Random(1)
    values = {0, 1 << 63}
    for centre in [rng.getrandbits(64) for _ in range(12)]:
        for _ in range(25):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([0, 1, 2, 3, 5, 7]))))
    values = sorted(np.array(sorted(values), np.uint64).view(np.int64).tolist())
    found = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = {(r.a, r.b) for r in simhash.close_fingerprints(found, crowd).collect()}
    root = {v: v for v in values}
    for _ in values:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    unsigned = [v % (1 << 64) for v in values]
    assert [root[v] for v in values] == [values[r] for r in roots_of(unsigned)]


def test_empty_table(spark):
    assert simhash.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
