"""Find licence notices in texts and how far each one covers its template.

Patience alignment: words that occur once in both the text and the template are
anchors. The longest sequence of them that is in the same order on both sides stays,
and the gaps between them are aligned in the same way. The share of a template's words
that find a partner is its coverage, so notices with changed, missing or added words
are still found and told apart.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.textarrays import Words, blocks, text_column
from citylake.session import ensure_package_on_executors

# Common notices with their SPDX names; one licence can have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("all rights reserved", "All rights reserved"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    # Licences and versions that differ in a word or two each have their own notice, so that none is taken for another.
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} {rest}")
      for name, kind, version in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
                                  ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
      for rest in (f"Public License as published by the Free Software Foundation, either version {version} of the License, "
                   "or (at your option) any later version",
                   f"Public License as published by the Free Software Foundation, version {version} of the License",
                   f"Public License version {version} as published by the Free Software Foundation")),
    *((f"EPL-{version}.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                           f"License {v}{version}.0") for version in "12" for v in ("", "v", "v. ")),
    *((f"CC-{short}-{version}", f"Licensed under a Creative Commons {terms} {version} {scope} License")
      for short, terms in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))),
)

# Words that are frequent in any text say little about where a notice is.
FREQUENT = ("a above all and any are as at by can for free in is it made may of on or public that the this to under use which with work "
            "you your")


def rising(values: list[int]) -> list[int]:
    """The places of a longest increasing subsequence, by piles of patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        piles[pile:pile + 1] = [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(k)
        k = below[k]
    return out[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal words (place in the text, place in the template), in order on both sides."""
    pairs, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        own, other = Counter(text[a:b]), Counter(template[c:d])
        at = {text[k]: k for k in range(a, b) if own[text[k]] == 1}
        anchors = [(at[template[k]], k) for k in range(c, d) if other[template[k]] == 1 and template[k] in at]
        anchors = [anchors[k] for k in rising([i for i, _ in anchors])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


class Notices:
    """Templates by their words."""

    def __init__(self, notices: Iterable[tuple[str, str]]):
        self.templates = [(name, Words([text]).hashes) for name, text in notices]
        self.templates = [(name, words) for name, words in self.templates if len(words)]
        self.known = np.unique(np.concatenate([w for _, w in self.templates] or [np.zeros(0, np.uint64)]))
        self.frequent = Words([FREQUENT]).hashes

    def _starts(self, words: np.ndarray, template: np.ndarray, coverage: float) -> np.ndarray:
        """Where a notice can begin: ``words`` are places in ``known``, or its length for others."""
        reach, need = 2 * len(template), int(np.ceil(coverage * len(template) - 1e-9))
        # Only so many words may lack, so most of the telling ones must lie close together.
        telling = template[~np.isin(template, self.frequent)]
        least = len(telling) - (len(template) - need)
        if least <= 0:
            telling, least = template, max(1, need)
        at = np.flatnonzero(np.append(np.isin(self.known, telling), False)[words])
        first = at[:max(0, len(at) - least + 1)]
        dense = first[at[least - 1:] - first < reach]
        if not len(dense):
            return dense
        own = np.append(np.isin(self.known, template), False)[words]
        start = np.unique(np.maximum(dense[:, None] - np.arange(reach), 0))
        sums = np.concatenate(([0], np.cumsum(own)))
        telling_before = np.searchsorted(at, start)
        last = np.append(at, np.full(least, len(words) + reach))[telling_before + least - 1]
        return start[own[start] & (last < start + reach) & (sums[np.minimum(start + reach, len(words))] - sums[start] >= need)]

    def find(self, texts: list[str], coverage: float) -> Iterator[tuple[int, str, float, int, int]]:
        """(text, name, coverage, first word, words) of every notice; where several templates
        fit the same words, only the one that explains most of them."""
        words = Words(texts)
        known = np.searchsorted(self.known, words.hashes)
        known[np.append(self.known, np.uint64(0))[known] != words.hashes] = len(self.known)
        found = []
        for name, template in self.templates:
            reach = 2 * len(template)
            for start in self._starts(known, template, coverage).tolist():
                text = int(np.searchsorted(words.offsets, start, side="right")) - 1
                # A wide view may hold the notice several times, so narrower ones are tried as well.
                for wide in (len(template), len(template) * 5 // 4, reach + len(template)):
                    stop = min(start + wide, int(words.offsets[text + 1]))
                    pairs = align(words.hashes[start:stop].tolist(), template.tolist())
                    if len(pairs) >= coverage * len(template) and pairs[-1][0] - pairs[0][0] < reach:
                        first, end = start + pairs[0][0], start + pairs[-1][0] + 1
                        # Words in between count half against those that fit.
                        found.append((end - first - 3 * len(pairs), end - first, -len(pairs) / len(template), first, end, text, name))
        taken: dict[int, list[tuple[int, int]]] = {}
        for _, _, share, first, end, text, name in sorted(found):
            if all(end <= a or first >= b for a, b in taken.get(text, ())):
                taken.setdefault(text, []).append((first, end))
                yield text, name, -share, first - int(words.offsets[text]), end - first


def find_licences(docs: DataFrame, notices: Iterable[tuple[str, str]] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """``doc_id``, ``licence``, ``coverage``, ``first_word`` and ``n_words`` for every notice in
    the whole text that has at least ``coverage`` of a template's words in order, within twice
    the template's length. Null texts
    and texts without words have none; repeated rows are searched like any other."""
    ensure_package_on_executors(docs.sparkSession)
    templates = Notices(notices)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = text_column(batch), batch.column("doc_id").to_pylist()
            for a, b in blocks(texts):
                rows = list(templates.find(texts[a:b], coverage))
                if rows:
                    text, *rest = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array([ids[a + t] for t in text], pa.int64()), *map(pa.array, rest)],
                                                     ["doc_id", "licence", "coverage", "first_word", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, licence string, coverage double, first_word long, n_words long")
