"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from citylake.llm.spelling import group_spellings
from conftest import rows_of


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    around = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted(((w, form.get(w), root(w), n, len(around[w]), words.get(form.get(w))) for w, n in words.items()), key=repr)


def test_equals_all_pairs(spark):
    """Made-up words with errors of every kind, also in runs of equal letters."""
    rng = random.Random(2)
    texts = [None, "", "!!", "×÷×÷×÷ ×÷×÷×÷ ×÷×÷×÷ ×÷×÷×÷÷", "a" * 3000 + " " + "a" * 3000 + " " + "a" * 3000 + (" " + "a" * 2999) * 7]
    bases = ["letter", "aabbcc", "aaaaaa", "École", "straße", "öffnen"] + ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(40)]
    for base in bases:
        for _ in range(rng.randint(2, 30)):
            word, k = base, rng.randrange(len(base))
            for _ in range(rng.choice([0, 0, 0, 1, 2])):
                word = rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice("abz") + word[k:], word[:k] + rng.choice("abz") + word[k + 1:]])
            texts.append(rng.choice([", ", "1", " λ "]).join([word] * rng.choice([1, 3])))
    docs = spark.createDataFrame([(t, 7, "clash") for t in texts], "text string, n int, word string").repartition(3)
    assert rows_of(group_spellings(docs)) == expected(texts)


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
