"""Streams over pages split into files that arrive in batches, with a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from citylake.operators import merge as M
from citylake.plans import jobs
from conftest import data_dir, rows_of
from pages_fixture import variant
from tables_fixture import ts, write_tables

RUN_TS = "2026-07-01 00:00:00"
PARTS = 4


def _split_pages(folder: str) -> list[str]:
    """The pages table cut into PARTS files in stored (arrival) order, oldest file first."""
    table = pq.read_table(f"{data_dir('sf0.01')}/city_pages.parquet")
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
        paths.append(path)
    return paths


def _two_sessions_of(start, spark, **kw):
    """Run a stream on the first half of the files, stop, add the rest, restart."""
    staging = tempfile.mkdtemp(prefix="citylake-parts-")
    paths = _split_pages(staging)
    source = tempfile.mkdtemp(prefix="citylake-source-")
    base = tempfile.mkdtemp(prefix="citylake-stream-")
    state, ckpt = f"{base}/state", f"{base}/checkpoint"
    for i, p in enumerate(paths):
        os.link(p, os.path.join(source, os.path.basename(p)))
        if i == PARTS // 2 - 1:
            start(spark, source, state, ckpt, **kw).awaitTermination()
    start(spark, source, state, ckpt, **kw).awaitTermination()
    return state


def _made_up_arrivals() -> list[tuple]:
    """Pages of two cities (made up) whose order matters: late ones, spellings of a related city that is
    never fetched, a fetch delivered twice, and fetches delivered again with another content."""
    def page(city, day, rank, related="Port Cado", *dates, html=None, status=200):
        reviews = '</div><div class="review" itemprop="review">'.join(
            f'<meta itemprop="datePublished" content="{d}"><div class="review-text">{city} {day} {d}</div>' for d in dates or ["2021-01-01"])
        text = variant('<meta itemprop="datePublished" content="2021-03-04"><div class="review-text">Quiet &amp; calm</div>', reviews)
        text = text.replace("<h1>Alba</h1>", f"<h1>{city}</h1>").replace("(Rank #12)", f"(Rank #{rank})").replace("Port Cado", related)
        text = text.replace('data-src="/a.jpg"', f'data-src="/{rank}.jpg"').replace("⭐ Overall Score", f"⭐ {'OVERALL' if day % 2 else 'Overall'} Score")
        return f"https://atlas.example/{city.lower()}", status, ts(day), html or text

    return [page("Alba", 9, 3, "port cado", "2021-05-01", "2021-03-01"), page("Alba", 3, 7, "PORT CADO", "2021-02-01", "2021-04-01"),
            page("Brio", 4, 1, "Port CADO"), page("ALBA", 5, 5, "Velm", "2021-04-01", "2021-04-15"), page("Alba", 3, 7, "PORT CADO", "2021-02-01", "2021-04-01"),
            page("Alba", 9, 2, "Zzyx", "2021-06-01"), page("Alba", 3, 1, "Aaa", "2021-01-02"), page("Brio", 6, 4, status=500), page("Brio", 7, 9, html="<p>error</p>")]


def test_late_arrivals_by_city(spark):
    """Deliveries of made-up pages: cities as one load gives them, late pages and new reviews as plain counting does."""
    pages = _made_up_arrivals()
    arrived = [(dt.datetime(2026, 4, 1, k // 2), *page) for k, page in enumerate(pages)]
    tables = write_tables(spark, {"arriving_pages": arrived, "city_pages": pages, "stored_cities": [(1, "Alba", 1, *[None] * 7, ts(1), None)],
                                  "stored_reviews": [(1, "old", dt.date(2021, 2, 1), ts(1))]})
    found = {r.name_key: r for r in jobs.stream_late_rows(spark, tables, deliveries=2).collect()}
    values = ["name", "city_rank", "country", "geoname_id"]
    batch = {r.name_key: r for r in jobs.ingest_cities(spark, tables).collect()}
    assert {k: [r[v] for v in values] for k, r in found.items()} == {k: [r[v] for v in values] for k, r in batch.items()}
    loaded = M.loaded_pages(jobs.parsed_pages(spark, tables)).select("city_key", "url", "fetched_at").collect()
    first = {}
    for at, url, _, fetched_at, _ in arrived:
        first.setdefault((url, fetched_at), at)
    came = [(r.city_key, first[r.url, r.fetched_at], (r.fetched_at, r.url)) for r in loaded]
    gained = [r.city_key for r in jobs.append_new_reviews(spark, tables).collect()]
    for key, r in found.items():
        own = [(at, seq) for city, at, seq in came if city == key]
        assert r.late_pages == sum(any(a < at and s > seq for a, s in own) for at, seq in own), key
        assert r.new_reviews == gained.count(key), key
        assert r.fetched_at == (max(seq for _, seq in own)[0] if own else None), key
    assert found["alba"].late_pages


def test_streams_read_folders_of_part_files(spark):
    """A table may be a folder of part files, as Spark writes it, as well as one file."""
    tables = tempfile.mkdtemp(prefix="citylake-tables-")
    for name in os.listdir(data_dir("odd")):
        source = os.path.join(data_dir("odd"), name)
        os.symlink(source, os.path.join(tables, name)) if name != "city_pages.parquet" else \
            spark.read.parquet(source).repartition(2).write.parquet(f"{tables}/{name}")
    for job in (jobs.stream_ingest_stats, jobs.stream_new_reviews, jobs.stream_ingest):
        found = rows_of(job(spark, tables))
        assert found and found == rows_of(job(spark, data_dir("odd")))
