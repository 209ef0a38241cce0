"""Rows that must not get lost: API records, late ranks, saved lookups, repeated fetches."""

import datetime as dt
import json
from citylake.operators import api as A
from citylake.operators import pages as P
from citylake.plans import jobs
from citylake.session import materialize
from conftest import data_dir

T0 = dt.datetime(2026, 3, 1)


def api_pages(spark, *bodies):
    """Made-up API responses, an hour apart."""
    rows = [("cities", T0 + dt.timedelta(hours=k), json.dumps(b)) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "resource string, fetched_at timestamp_ntz, body string")


def test_records_without_an_offset_stay(spark):
    page = lambda name, **p: {"pagination": p, "data": [{"city_name": name}]}
    pages = api_pages(spark, page("A", offset=0), page("B"), page("C"), page("D", offset="7"))
    assert {(r.name, r.page_offset) for r in A.scan_api_pages(pages).collect()} == {("A", 0), ("B", None), ("C", None), ("D", None)}
    assert [r.valid for r in A.validate_api_pages(pages).orderBy("fetched_at").collect()] == [True, False, False, False]


def test_repeated_fetches_parse_to_the_winning_copy(spark):
    page = lambda city: f'<div class="text"><h1>{city}</h1><h2>X</h2></div>'
    rows = [("u", 200, T0, page("A")), ("u", 200, T0, page("A")), ("v", 200, T0, page("A")), ("v", 200, T0, page("B")),
            ("w", None, T0, page("C")), ("w", 200, T0, None), (None, 200, None, page("D")), (None, 304, None, page("E"))]
    pages = spark.createDataFrame(rows, "url string, status int, fetched_at timestamp_ntz, html string")
    for keep in (False, True):
        got = {(r.url, r.status, r.city) for r in P.parse_distinct(pages, keep_bad_html=keep).collect()}
        assert got == {("u", 200, "A"), ("v", 200, "B"), ("w", None, None), (None, 304, "E")}
    assert {(r.url, r.route) for r in P.triage_responses(pages).collect()} == {("u", "parse"), ("v", "parse"), ("w", "failed"), (None, "parse")}


def test_only_repeated_fetches_are_moved(spark):
    """The one shuffle lies above the join that picks repeated fetches; without any there is none."""
    plan = lambda pages: P.parse_distinct(pages, tabs=())._jdf.queryExecution().executedPlan().toString()
    pages = materialize(jobs._t(spark, data_dir("sf0.001"), "city_pages").repartition(32), "pages")
    moved = plan(pages)
    assert moved.count("Exchange hashpartitioning") == 1 and moved.count("BroadcastHashJoin") == 2
    assert "LeftAnti" in moved[:moved.index("Exchange hashpartitioning")] and "LeftSemi" in moved[moved.index("Exchange hashpartitioning"):]
    assert "Exchange" not in plan(materialize(pages.dropDuplicates(["url", "fetched_at"]).repartition(32), "single"))


def test_report_over_loaded_tables(spark):
    report = jobs.load_and_report(spark, data_dir("sf0.001"))
    rows = report.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1)) and rows
    ranks = [r["rank"] for r in rows]
    assert ranks == sorted(ranks, key=lambda x: (x is not None, x or 0))
    latest = {r.city_key: r for r in jobs.city_profile_latest(spark, data_dir("sf0.001")).collect()}
    from citylake.functions.text import name_key
    keyed = report.withColumn("key", name_key("city")).collect()
    shared = [r for r in keyed if r.key in latest]
    assert shared and all(r["rank"] == latest[r.key]["rank"] for r in shared)
