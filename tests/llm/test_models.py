"""Learned operators on held-out documents, licence alignment and the corpus stages."""

import os

import numpy as np
import pytest

import corpus_pipeline
from citylake.llm import queries
from citylake.llm.language import best_path, fit_languages, predict_languages
from citylake.llm.licences import NOTICES, Notices, align, find_licences, rising
from citylake.llm.quality import fit_quality, score_quality
from citylake.llm.repeats import whole_characters
from citylake.llm.toxicity import ToxicGrammar, fit_toxicity, score_toxicity
from citylake.session import materialize
from conftest import data_dir

# Made-up rows that every operator must take: nothing in them, odd characters, one long word.
ODD = [(None, None), (1, None), (2, ""), (3, " \n\n "), (4, "???"), (5, "x" * 200_000), (6, "\x00"), (6, "\x00"), (7, "‮é🙂")]


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.1")


def share(frame, condition):
    return frame.selectExpr(f"avg(cast({condition} as double))").first()[0]


def test_languages(spark, tables):
    found = queries.document_languages(spark, tables).join(queries.table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    assert share(found.filter("held_out and lang is not null"), "lang = lang_pred") > 0.98


def test_toxicity(spark, tables):
    found = queries.toxic_documents(spark, tables).join(queries.table(spark, tables, "labels"), "doc_id").filter("held_out")
    assert share(found.filter("toxic = 1"), "predicted = 1") > 0.9
    assert share(found.filter("toxic = 0"), "predicted = 0") > 0.98


def test_toxic_clauses_weigh_more_than_words():
    grammar = ToxicGrammar({})
    strength = lambda text: grammar.clauses([text])[0, 0]
    assert strength("you are an idiot") > strength("an idiot passed") > strength("he is not an idiot") > strength("hello")
    assert strength("idiot, he said") > strength("he said idiot")
    for quoted in ('he said "you are an idiot"', "he said: you are an idiot", "he wrote, “you are an idiot”"):
        assert strength(quoted) == strength("he said you are an idiot") < strength("you are an idiot")
    assert strength("he said so. You are an idiot") == strength("he said, you are an idiot") == strength("you are an idiot")
    assert strength("he doesn't look like an idiot") == strength("he is not an idiot")
    assert strength("I will kill you") > 0 == strength("to kill time")


def test_quality(spark, tables):
    labels = queries.table(spark, tables, "labels").withColumnRenamed("quality", "label")
    found = queries.document_quality(spark, tables).join(labels, "doc_id")
    assert share(found.filter("label = 1"), "kept") > 0.99
    assert share(found.filter("label = 0"), "not kept") > 0.9


def test_copies_are_sampled_one_by_one(spark, monkeypatch):
    text = "The river runs past the old town, and people walk along it in the evening. " * 5
    docs = spark.range(4000).selectExpr("id doc_id", f"'{text}' text", "'en' lang")
    sizes = []
    monkeypatch.setattr("citylake.llm.quality.fit_scorer", lambda rows, good: sizes.append(len(rows)))
    fit_quality(docs, sample_rows=400)
    assert len(sizes) == 1 and 300 < sizes[0] < 500
    assert predict_languages(docs.limit(1), fit_languages(docs, sample_rows=400)).first().lang_pred == "en"


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'en' lang", "1 score", "2 quality")
    none, labels = docs.limit(0), spark.createDataFrame([(1, 1), (1, 0), (2, None)], "doc_id long, toxic int")
    for rows, n in ((docs, len(ODD)), (none, 0)):
        predicted = predict_languages(rows, fit_languages(rows)).collect()
        assert len(predicted) == n and all(r.lang_pred == "und" for r in predicted if r.doc_id in (1, 2, 3, 4, 6))
        assert score_toxicity(rows, fit_toxicity(rows, labels)).count() == n
        assert score_quality(rows, fit_quality(rows)).count() == n
        assert find_licences(rows).count() == 0


def test_licence_notices(spark):
    rows = [(1, "Foo. Licensed under CC BY-NC 4.0.\nLicensed under the Apache Licence, version 2.0"), (2, "the license is under this work"),
            (3, "This work is now licensed under GNU General Public License version 3 -- All rights reserved. all RIGHTS reserved")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.licence, round(r.coverage, 2)) for r in found) == [
        (1, 1, "CC-BY-NC-4.0", 1.0), (1, 8, "Apache-2.0", 0.88), (3, 0, "GPL-3.0", 0.92), (3, 12, "all rights reserved", 1.0), (3, 15, "all rights reserved", 1.0)]
    assert rising([3, 1, 4, 1, 5, 2, 6]) in ([1, 2, 4, 6], [0, 2, 4, 6]) and align([1, 9, 2, 3, 3], [1, 2, 3, 8, 3]) == [(0, 0), (2, 1), (3, 2), (4, 4)]


FSF = ("This {what} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
       "published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any later version.")
CC = "This work is licensed under a Creative Commons {} License. To view a copy of this license, visit the address below."


@pytest.mark.parametrize("name, text", [
    ("GPL-3.0", FSF.format(what="program", mark=":", kind="General", comma=",", version=3)),
    ("GPL-2.0", FSF.format(what="program", mark=";", kind="General", comma=";", version=2)),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", FSF.format(what="library", mark=";", kind="Lesser General", comma=";", version="2.1")),
    ("LGPL-3.0", FSF.format(what="program", mark=":", kind="Lesser General", comma=",", version=3)),
    ("AGPL-3.0", FSF.format(what="program", mark=":", kind="Affero General", comma=",", version=3)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided "
            "that the above\ncopyright notice and this permission notice appear in all copies."),
    ("EPL-2.0", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "All the best. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                "which accompanies this distribution"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use it"),
    ("CC-BY-4.0", CC.format("Attribution 4.0 International")),
    ("CC-BY-SA-4.0", CC.format("Attribution-ShareAlike 4.0 International")),
    ("CC-BY-NC-ND-4.0", CC.format("Attribution-NonCommercial-NoDerivatives 4.0 International")),
    ("CC-BY-SA-3.0", CC.format("Attribution-ShareAlike 3.0 Unported")),
    ("CC0-1.0", "To the extent possible under law, Ada has waived all copyright and related or neighboring rights to Alba."),
])
def test_standard_notices(name, text):
    found = list(Notices(NOTICES).find(["before it", f"Some words first. {text} And more of them."], 0.8))
    assert [(t, licence) for t, licence, *_ in found] == [(1, name)]


def test_cut_characters(spark):
    row = spark.createDataFrame([(bytearray(b"a\xc3\xa9\xa9b\xe2\x82 \xf0\x9f\x99\x82\xc3"),)], "b binary").select(whole_characters("b")).first()
    assert row[0] == "aéb 🙂"


def test_corpus_stages(spark):
    docs = queries.table(spark, data_dir("odd"), "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir("odd")), "stage")
        if stage is not corpus_pipeline.encode:
            assert result.columns == docs.columns
        counts.append(result.count())
        docs = result
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2


@pytest.mark.parametrize("extra", [("quality", "n_bytes", "n_removed", "n_spans", "kept", "others"), ()])
def test_stages_keep_columns_as_they_are(spark, extra):
    """Made-up columns with the names of the operators' own, and a table with only id and text."""
    text = "The report was read by all of the people in the town, and it was of use to them. "
    docs = spark.createDataFrame([(k, text * (k + 1), *("mine" for _ in extra)) for k in range(5)], ["doc_id", "text", *extra])
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.columns == docs.columns
        assert all(set(r[2:]) <= {"mine"} for r in kept.collect())


def test_notices_in_a_row_are_all_found():
    """Made-up repeats of slightly changed notices."""
    notice = "Licensed under an Apache License, Version 2.0. "
    found = list(Notices(NOTICES).find(["Foo. " + notice * 3, notice * 2 + "Licensed now under the well known Apache License, Version 2.0"], 0.8))
    assert sorted((text, first) for text, name, _, first, _ in found if "Apache" in name) == [(0, 1), (0, 9), (0, 17), (1, 0), (1, 8), (1, 16)]


def test_best_path_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(4)
    for length, languages in ((1, 3), (5, 3), (6, 2)):
        scores = rng.normal(size=(length, languages)).astype(np.float32)
        value = lambda path: sum(scores[k, c] for k, c in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(value(path) for path in product(range(languages), repeat=length))
        assert abs(value(best_path(scores, np.array([0, length]), 0.7)) - best) < 1e-5


def test_more_languages_than_a_byte_can_count():
    scores = np.zeros((2, 200), np.float32)
    scores[:, 150] = 1
    assert best_path(scores, np.array([0, 2])).tolist() == [150, 150]
