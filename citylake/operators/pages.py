"""Fetched pages: deduplication, triage and the one parsing pass.

Every extraction reads the record produced by :func:`parse_pages`, which reads
each page exactly once (one ``mapInArrow`` pass, no shuffle). Jobs that need
several tabs select them from that record; a multi-table load writes it once to
a run folder and reads it back, so pages are never parsed twice.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Collection
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylake import schemas
from citylake.functions import climate
from citylake.functions import text as tx
from citylake.session import ensure_package_on_executors, materialize


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One row per (url, fetched_at); rows equal in both are one fetch.

    When their other values differ, the row with a non-NULL html wins, then the
    greater status, then the greater html (code point order). The key is nearly
    unique, so the aggregation spreads evenly even when one city dominates.
    """
    best = F.max_by(F.struct("status", "html"),
                    F.struct(F.col("html").isNotNull(), F.col("status"), F.col("html")))
    # The pages are parsed right after this shuffle, and parsing costs far more
    # per byte than moving the bytes. An explicit partition count keeps the
    # shuffle from being coalesced into a few large, slow parsing tasks; it is
    # never below the number of input splits, so a task parses about one
    # split's worth of pages however large the crawl grows.
    spark = pages.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism,
            pages.rdd.getNumPartitions())
    return (pages.repartition(n, "url", "fetched_at").groupBy("url", "fetched_at").agg(best.alias("w"))
            .select("url", F.col("w.status").alias("status"), "fetched_at",
                    F.col("w.html").alias("html")))


def triage_responses(pages: DataFrame) -> DataFrame:
    """Route each distinct fetch: 'failed' for a NULL or 4xx/5xx status, else 'parse'.

    Which copy of a fetch wins is settled by whether it has html and by its status,
    so no html is moved.
    """
    best = F.max(F.struct(F.col("html").isNotNull().alias("has_html"), F.col("status")))
    fetches = pages.groupBy("url", "fetched_at").agg(best.alias("w")).select("url", "fetched_at", "w.status")
    failed = F.col("status").isNull() | F.col("status").between(400, 599)
    return fetches.select("url", "fetched_at", "status",
                        F.when(failed, "failed").otherwise("parse").alias("route"))


LABELLED_TABS = ("scores", "guide", "cost_of_living")


# Pages read at a time: what is held of them in Python doesn't grow with Spark's batches.
PAGES_AT_ONCE = 200


def _parts(batch):
    return (batch.slice(at, PAGES_AT_ONCE) for at in range(0, batch.num_rows, PAGES_AT_ONCE))


def _nested_array(values: list, kind):
    """An Arrow array of lists and dicts, or tuples in the order of the fields, built field by field,
    which is much faster than value by value."""
    import pyarrow as pa

    if pa.types.is_list(kind):
        ends = [0, *accumulate([len(v) if v else 0 for v in values])]
        inner = _nested_array(list(chain.from_iterable(filter(None, values))), kind.value_type)
        missing = pa.array([v is None for v in values], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), inner, type=kind, mask=missing)
    if pa.types.is_struct(kind):
        columns = zip(*values) if values and values[0].__class__ is tuple else ([v[f.name] for v in values] for f in kind)
        fields = [_nested_array(column, f.type) for column, f in zip(columns, kind)]
        return pa.StructArray.from_arrays(fields, fields=list(kind))
    return pa.array(values, kind)


# What became of a page, without what it says.
OUTCOME = ("url", "fetched_at", "status", "outcome", "reason", "errors")


def _raw_schema(keep_bad_html: bool, outcomes_only: bool) -> StructType:
    whole = schemas.RAW_PAGE_WITH_HTML if keep_bad_html else schemas.RAW_PAGE
    return StructType([f for f in whole if f.name in (*OUTCOME, "bad_html")]) if outcomes_only else whole


def _parse_batches(batches, keep_bad_html: bool = False, tabs: Collection[str] | None = None, outcomes_only: bool = False):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    from citylake.functions.city_page import read_city_page

    out_schema = to_arrow_schema(_raw_schema(keep_bad_html, outcomes_only))
    names = out_schema.names[3:]
    for batch in (part for whole in batches for part in _parts(whole)):
        statuses = batch.column("status").to_pylist()
        htmls = batch.column("html").to_pylist()
        cols = {n: [] for n in names}
        for status, html in zip(statuses, htmls):
            try:
                rec = read_city_page(status, html, tabs)
            except Exception as e:
                # One page the reader cannot handle is set aside, never the whole task.
                rec = {"outcome": "skipped", "reason": "unreadable",
                       "errors": [{"tab": None, "message": f"{type(e).__name__}: {e}"}]}
            if keep_bad_html:
                rec["bad_html"] = html if rec["outcome"] in ("failed", "skipped") else None
            for n in names:
                cols[n].append(rec.get(n))
        arrays = [batch.column("url"), batch.column("fetched_at"), batch.column("status")]
        arrays += [_nested_array(cols[n], out_schema.field(n).type) for n in names]
        yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)


def parse_pages(pages: DataFrame, keep_bad_html: bool = False, tabs: Collection[str] | None = None,
                outcomes_only: bool = False) -> DataFrame:
    """Parse fetched pages into :data:`citylake.schemas.PARSED_PAGE` records.

    Input columns: url, status, fetched_at, html (other columns are dropped
    before the Python stage so that only what is read crosses to Python).
    ``outcome`` is failed, skipped, partial or ok; ``reason`` says why a failed or
    skipped page loads nothing; ``errors`` lists unreadable tabs. With
    ``keep_bad_html`` a ``bad_html`` column carries the html of failed and
    skipped pages (NULL otherwise), so they can be set aside without reading
    the pages again. ``tabs`` names the tabs to read, by their compact menu names
    (default all); the others stay NULL, and most of their markup is never read. With
    ``outcomes_only`` the tabs are read as well, for their errors, but only :data:`OUTCOME` is returned.
    """
    ensure_package_on_executors(pages.sparkSession)
    src = pages.select(F.col("url"), F.col("fetched_at").cast("timestamp_ntz"),
                       F.col("status").cast("int"), F.col("html"))
    raw = src.mapInArrow(functools.partial(_parse_batches, keep_bad_html=keep_bad_html, tabs=tabs, outcomes_only=outcomes_only),
                         _raw_schema(keep_bad_html, outcomes_only))
    if outcomes_only:
        return raw
    # Labels are cleaned in a step of their own, as looking for repeated ones reads them several times.
    cleaned = raw.withColumns({c: tx.labelled_values(c) for c in LABELLED_TABS})
    return cleaned.withColumns({"weather": climate.readings("weather"), **{c: tx.last_per_label(c) for c in LABELLED_TABS}})


def parse_distinct(pages: DataFrame, keep_bad_html: bool = False, tabs: Collection[str] | None = None,
                   outcomes_only: bool = False) -> DataFrame:
    """:func:`parse_pages` of :func:`dedupe_pages`, moving only fetches stored more than once.

    Counting the rows of each fetch reads no html. The keys of repeated fetches are written
    first, so their size is known before pages are joined with them: while they are small
    they are broadcast, and all other pages of a large scan are parsed where they are read.
    """
    keys = ["url", "fetched_at"]
    repeated = materialize(pages.groupBy(*keys).count().filter("count > 1").select(*keys), "repeated_fetches")
    dealt = spread(pages)
    if not repeated.isEmpty():
        def same(df):
            return df["url"].eqNullSafe(repeated["url"]) & df["fetched_at"].eqNullSafe(repeated["fetched_at"])

        columns = ["url", "status", "fetched_at", "html"]
        dealt = dealt.join(repeated, same(dealt), "left_anti").select(*columns).unionByName(
            dedupe_pages(pages.join(repeated, same(pages), "left_semi")).select(*columns))
    return parse_pages(dealt, keep_bad_html, tabs, outcomes_only)


# Rows are dealt anew where the cores would otherwise take so many times as long as with even partitions.
UNEVEN = 1.3
# About how many rows a task reads at most: steps after reading sort what a task has read, in the executors' memory.
ROWS_A_TASK = 20_000


def spread(df: DataFrame) -> DataFrame:
    """Give a Python stage over a table scan partitions that keep all cores busy to its end.

    Inputs that arrive so pass unchanged. Otherwise a small table would be read by a single
    task, a few partitions more than cores would take twice as long, and those of a file with few
    row groups may hold no rows at all. Well compressed files give partitions of very many pages; more
    and smaller ones keep a task's memory the same at any table size. Counting the rows of each
    partition reads no column.
    Such rows are dealt anew by a running number: dealing them round robin would first sort
    them, whole pages included, in the executors' memory. Use it on scans only, as a plan
    with a shuffle would run that shuffle twice.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    filled, most, rows = (df.groupBy(F.spark_partition_id().alias("part")).count()
                          .agg(F.count("*"), F.max("count"), F.sum("count")).first())
    if not rows or most <= ROWS_A_TASK and most * math.ceil(filled / cores) <= UNEVEN * rows / cores:
        return df
    even = cores * math.ceil(max(df.rdd.getNumPartitions(), rows / ROWS_A_TASK) / cores)
    return df.withColumn("_dealt", F.monotonically_increasing_id()).repartition(even, "_dealt").drop("_dealt")


def loaded(parsed: DataFrame) -> DataFrame:
    """Pages that load: neither failed nor skipped."""
    return parsed.filter(F.col("outcome").isin("ok", "partial"))


def quarantine_pages(parsed: DataFrame) -> DataFrame:
    """Failed and skipped pages with the first reason that applies."""
    return (parsed.filter(F.col("outcome").isin("failed", "skipped"))
            .select("url", "fetched_at", "status", "reason"))


def tab_errors(parsed: DataFrame) -> DataFrame:
    """One row per unreadable listed tab of a page that still loads."""
    return (loaded(parsed)
            .select("url", "fetched_at", F.explode("errors").alias("e"))
            .select("url", "fetched_at", F.col("e.tab").alias("tab"),
                    F.col("e.message").alias("message")))


def ingest_stats(parsed_all_rows: DataFrame) -> DataFrame:
    """Counts by outcome over every fetched row (repeats included)."""
    o = F.col("outcome")
    return parsed_all_rows.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(o == "ok").alias("ok"),
        F.count_if(o == "partial").alias("partial"),
        F.count_if(o == "skipped").alias("skipped"),
        F.count_if(o == "failed").alias("failed"),
    )
