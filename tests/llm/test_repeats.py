"""Removed repeats against a direct reading of the rule."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from citylake.llm import repeats
from citylake.llm.repeats import remove_repeats
from citylake.llm.suffixes import common_prefixes, leading_words, suffix_order


def expected(rows, length):
    """Remaining bytes per row, by a table of every string's smallest document."""
    first = {}
    data = [(10**18 if i is None else i, (t or "").encode()) for i, t in rows]
    for doc, text in data:
        for k in range(len(text) - length + 1):
            s = text[k:k + length]
            first[s] = min(doc, first.get(s, doc))
    for doc, text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if first[text[k:k + length]] < doc:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int(np.diff(np.concatenate(([0], gone.astype(int)))).clip(0).sum())
        yield doc, len(text), int(gone.sum()), spans, kept


def made_up_rows(seed, n=150):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(12)]
    rows = [(7, None), (8, ""), (9, "a" * 300), (10, "a" * 120), (11, "ab" * 90), (3, "ab" * 40), (12, "\x00" * 70), (13, "\x00" * 60)]
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 30)))
                 for _ in range(rng.randint(1, 6))]
        rows.append((rng.choice([None, 5, i + 20, i + 20, i + 20]), rng.choice(["", "."]).join(parts)))
    return rows + rows[:20] + [(900 + i, rows[30][1]) for i in range(40)]


@pytest.mark.parametrize("length, crowd", [(50, 1 << 15), (33, 1 << 15), (50, 8), (33, 1)])
def test_same_bytes_as_the_rule(spark, monkeypatch, length, crowd):
    monkeypatch.setattr("citylake.llm.repeats.BUCKET_BYTES", 9000)
    monkeypatch.setattr("citylake.llm.repeats.CROWD", crowd)
    rows = made_up_rows(length)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_spans int")
    got = sorted((10**18 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in remove_repeats(docs, length).collect())
    assert got == sorted(expected(rows, length))


def test_a_passage_in_many_documents_spreads_over_the_shares():
    """Made-up documents: one passage with different text around it."""
    rng, shares = random.Random(3), 16
    other = lambda: "".join(rng.choices("abcdefghij ", k=60))
    texts = [other() + "the same short passage stands in all of these documents" + other() for _ in range(2000)]
    bucket = pa.table({"bucket": [0] * len(texts), "doc_id": range(len(texts)), "text": texts})
    by_share = lambda t: [t.filter(pc.equal(t["bucket"], k)) for k in pc.unique(t["bucket"]).to_pylist()]
    told = pa.concat_tables([repeats._shared_anchors(100)(t) for t in by_share(repeats._anchors(50, shares)(bucket))])
    sizes = [sum(map(len, t["share"].to_pylist())) for t in by_share(repeats._excerpts(50, shares)(bucket, told))]
    assert len(sizes) == shares and max(sizes) < 2 * sum(sizes) / shares


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_and_prefixes():
    rng = np.random.default_rng(1)
    for size, letters in ((1, 2), (40, 1), (500, 2), (3000, 4)):
        data = rng.integers(97, 97 + letters, size).astype(np.uint8)
        wanted = rng.random(size) < 0.6
        words = leading_words(data, 40)
        text = data.tobytes()
        order = suffix_order(data, wanted, words, 32)
        keys = [text[i:i + 32].ljust(32, b"\0") for i in order]
        assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist() and keys == sorted(keys)
        shared = common_prefixes(order, words, 32)
        for a, b, n in zip(keys, keys[1:], shared[1:].tolist()):
            assert a[:n] == b[:n] and (n == 32 or a[n] != b[n])
