"""Compare the word use of the sources of a corpus, language by language.

Single-pass in-memory indexing: every task counts terms in memory until a block is full,
then writes the block as runs sorted by term, dealt to shards by a hash of the term. Each
shard merges its runs with a heap into the frequencies of its terms. Distances between two
sources start from the value they would have if neither used any term; only terms that one
of them uses then correct it.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.bytewords import byte_table, word_lists
from citylake.session import ensure_package_on_executors, materialize

# Terms are runs of ASCII letters and of characters beyond ASCII.
TERM_BYTES = byte_table(lambda c: 97 <= c <= 122 or c >= 128)
BLOCK_TERMS = 1_000_000
# Cells of a table of terms and sources, or of sources and sources, that are compared together.
CELLS = 100_000
# Shares are in parts of a billion, taken in two steps so that no product leaves 64 bits.
STEPS = (31_250, 32_000)
RUN = pa.struct([("lang", pa.string()), ("source", pa.string()), ("terms", pa.binary()), ("counts", pa.list_(pa.int64()))])


def _runs(shards: int, limit: int):
    """Count the terms of each (lang, source), and in how many documents of each lang they
    are (source null). A full block leaves as runs sorted by term, in one row for each shard."""

    def spill(block: dict) -> pa.RecordBatch:
        parts = []
        for (lang, source), counted in block.items():
            terms = sorted(counted)
            shard = np.fromiter(map(crc32, terms), np.int64, len(terms)) % shards
            order = np.argsort(shard, kind="stable")
            terms, shard = [terms[i] for i in order], shard[order]
            counts = np.fromiter(map(counted.__getitem__, terms), np.int64, len(terms))
            cuts = np.concatenate((np.flatnonzero(np.diff(shard, prepend=-1)), [len(terms)]))
            parts += [(shard[a], lang, source, b" ".join(terms[a:b]), counts[a:b]) for a, b in zip(cuts, cuts[1:])]
        parts.sort(key=itemgetter(0))
        shard, *fields = zip(*parts) if parts else [()] * (1 + RUN.num_fields)
        cuts = np.concatenate((np.flatnonzero(np.diff(shard, prepend=-1)), [len(parts)])).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in zip(fields, RUN)], fields=list(RUN))
        return pa.RecordBatch.from_arrays([pa.array(np.array(shard, np.int64)[cuts[:-1]]), pa.ListArray.from_arrays(cuts, runs)], ["shard", "runs"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                counted, documents, seen = block[lang, source], block[lang, None], set()
                held -= len(counted) + len(documents)
                for words in word_lists(text.encode(), TERM_BYTES):
                    counted.update(words)
                    seen.update(words)
                documents.update(seen)
                held += len(counted) + len(documents)
                if held >= limit:
                    yield spill(block)
                    block, held = defaultdict(Counter), 0
        yield spill(block)

    return run


def _merge(least_docs: int):
    """Merge the runs of one shard; terms in fewer documents of their language are left out."""

    def merge(rows):
        by_lang = defaultdict(list)
        for run in pa.chunked_array(c.flatten() for c in rows.column("runs").chunks).to_pylist():
            by_lang[run["lang"]].append(run)
        found = []
        for lang, runs in by_lang.items():
            entries = heapq.merge(*(zip(run["terms"].split(), repeat(k), run["counts"]) for k, run in enumerate(runs)))
            for term, uses in groupby(entries, itemgetter(0)):
                total: dict = {}
                for _, k, n in uses:
                    source = runs[k]["source"]
                    total[source] = total.get(source, 0) + n
                if total.pop(None) >= least_docs:
                    found.append((lang, term.decode(), list(total), list(total.values())))
        lang, term, sources, counts = zip(*found) if found else [()] * 4
        return pa.table({"lang": pa.array(lang, pa.string()), "term": pa.array(term, pa.string()),
                         "sources": pa.array(sources, pa.list_(pa.string())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return merge


def term_frequencies(docs: DataFrame, least_docs: int = 30, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``lang``, ``term``, and how often each of its ``sources`` uses it (``counts``), for the
    terms in at least ``least_docs`` documents of the language."""
    spark = docs.sparkSession
    ensure_package_on_executors(spark)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    runs = docs.select("lang", "source", "text").mapInArrow(
        _runs(shards, block_terms), "shard long, runs array<struct<lang: string, source: string, terms: binary, counts: array<long>>>")
    return runs.groupBy("shard").applyInArrow(
        _merge(least_docs), "lang string, term string, sources array<string>, counts array<long>")


def _share(count: Column, total: str, terms: str, smoothing: int) -> Column:
    """1 + floor(10^9 * (count + smoothing) / (total + smoothing * terms)), exactly."""
    whole = F.col(total) + smoothing * F.col(terms)
    part = (count + smoothing) * STEPS[0]
    return 1 + F.call_function("div", part, whole) * STEPS[1] + F.call_function("div", part % whole * STEPS[1], whole)


def _shares(counts: np.ndarray, whole: np.ndarray, smoothing: int) -> np.ndarray:
    """:func:`_share` of arrays."""
    part = (counts + smoothing) * STEPS[0]
    return 1 + part // whole * STEPS[1] + part % whole * STEPS[1] // whole


def _distances(smoothing: int):
    """How much a group of terms adds to the distances of a block of sources from the others.

    The first group of terms also brings the distances without any use. A term corrects a
    pair once: for its source in the block, unless an earlier source that uses it too did."""

    def measure(key, terms, sources):
        first, block = key[1].as_py() == 0, key[2].as_py()
        sources = sources.sort_by("source")
        names, n = sources.column("source").to_pylist(), sources.num_rows
        kept, blocks = sources.column("terms")[0].as_py(), sources.column("blocks")[0].as_py()
        if kept:
            whole = sources.column("total").to_numpy() + smoothing * kept
            unused = _shares(np.zeros(n, np.int64), whole, smoothing)
            place = {name: i for i, name in enumerate(names)}
            lists = terms.column("sources").combine_chunks()
            who = np.fromiter(map(place.__getitem__, lists.flatten().to_pylist()), np.int64)
            row = np.repeat(np.arange(terms.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            share = np.tile(unused, (terms.num_rows, 1))
            uses = np.zeros(share.shape, bool)
            uses[row, who] = True
            share[row, who] = _shares(terms.column("counts").combine_chunks().flatten().to_numpy(), whole[who], smoothing)
        out = []
        for i in range(block, n, blocks):
            value, back = np.zeros((2, n), np.int64)
            if kept:
                base = np.abs(unused - unused[i])
                mine = uses[:, i]
                more = np.abs(share[mine] - share[mine, i:i + 1]) - base
                more[:, :i][uses[mine, :i]] = 0
                back = more.sum(0)
                value = back + kept * base if first else back
            others = np.arange(n) != i
            other = pa.array(names, pa.string()).filter(pa.array(others))
            mine = pa.array([names[i]] * (n - 1), pa.string())
            out += [pa.table({"source": mine, "item": other, "value": value[others]}),
                    pa.table({"source": other, "item": mine, "value": back[others]})]
        found = pa.concat_tables(out)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    return measure


def audit_sources(docs: DataFrame, least_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """How the sources of each language differ in their use of terms.

    ``docs`` has text, lang and source; nulls count as empty, other columns are ignored and
    repeated rows count as often as they are there. A source's share of a term is
    1 + floor(10^9 * (count + smoothing) / (total + smoothing * terms)), over the terms in at
    least ``least_docs`` documents of the language. Returns lang, source, part, item, value, rank:

    * part ``pair``: every other source of the language, with the summed differences of all
      shares (0 without terms), farthest first;
    * part ``term``: the ``top`` terms whose share is farthest above the language's.

    Ties go by item. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = materialize(term_frequencies(docs, least_docs), "term_frequencies")
    uses = terms.select("lang", "term", F.expr("aggregate(counts, 0L, (a, n) -> a + n)").alias("in_lang"),
                        F.explode(F.arrays_zip("sources", "counts")).alias("u")).select(
        "lang", "term", "in_lang", F.col("u.sources").alias("source"), F.col("u.counts").alias("n"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .fillna(0, ["total"]), "sources")
    langs = materialize(
        groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("n_sources"))
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").fillna(0, ["terms"])
        .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("n_sources") / CELLS)))
        .withColumn("blocks", F.ceil(F.col("n_sources") * F.col("n_sources") / CELLS)), "languages")

    above = (uses.join(groups, ["lang", "source"]).join(langs, "lang")
             .withColumn("value", _share(F.col("n"), "total", "terms", smoothing)
                         - _share(F.col("in_lang"), "lang_total", "terms", smoothing))
             .filter("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    every_block = F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")
    dealt = terms.join(langs, "lang").select(
        "lang", F.expr("pmod(xxhash64(term), parts)").alias("group"), every_block, "sources", "counts")
    shape = (groups.join(langs, "lang").withColumn("group", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select("lang", "group", every_block, "source", "total", "terms", "blocks"))
    keys = ["lang", "group", "block"]
    pairs = (dealt.groupBy(*keys).cogroup(shape.groupBy(*keys))
             .applyInArrow(_distances(smoothing), "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).union(above.select("*", rank).filter(F.col("rank") <= top))
