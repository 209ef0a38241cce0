"""The audit of sources against plain counting over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest

from citylake.llm import divergence
from conftest import rows_of

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def made_up_rows():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Ör", "zé", "LO", "日本") for b in "abcdefgh"]
    rows = [(doc, "".join(rng.choice(words[:rng.choice([5, 40])]) + rng.choice([" ", "1", "_", "\n"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["x", "x", "x", "y", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", "é", None]), "clash") for doc in range(120)]
    return rows + rows[:9] + [(None, None, "x", "silent", None), (1, "once only", "rare", "a", None), (1, "", "rare", "b", None)]


def expected(rows, least, smoothing, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t in docs[lang] if docs[lang][t] >= least]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        mine, whole = share(uses[lang, source]), share(uses[lang])
        pairs = [(sum(abs(mine[t] - q[t]) for t in kept), other) for name, other in groups
                 if name == lang and other != source for q in [share(uses[lang, other])]]
        terms = [(mine[t] - whole[t], t) for t in kept if uses[lang, source][t] and mine[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda f: (-f[0], f[1].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found, 1) if part == "pair" or rank <= top]
    return sorted(out, key=repr)


@pytest.mark.parametrize("cells, block", [(4_000_000, 1_000_000), (6, 10)])
def test_equals_plain_counting(spark, monkeypatch, cells, block):
    """Once in one piece, once with tiny blocks of terms and of sources."""
    monkeypatch.setattr(divergence, "CELLS", cells)
    monkeypatch.setattr(divergence.term_frequencies, "__defaults__", (30, block))
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert rows_of(divergence.audit_sources(docs, least_docs=6, top=7)) == expected(rows, 6, 5, 7)


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts(spark):
    count, total, terms = 3 * 10**12 + 7, 9 * 10**13 + 11, 10**6 + 3
    found = spark.createDataFrame([(count, total, terms)], "n long, total long, terms long")
    from pyspark.sql import functions as F
    exact = 1 + 10**9 * (count + 5) // (total + 5 * terms)
    assert found.select(divergence._share(F.col("n"), "total", "terms", 5)).first()[0] == exact
