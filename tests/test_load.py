"""The whole load on hand-written pages: expected tables, reruns and late pages."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from citylake.plans import ingest as IN
from citylake.plans import jobs
from conftest import rows_of
from pages_fixture import DETAIL, variant
from tables_fixture import api_page, ts, write_tables

RUN_TS = "2026-07-01 00:00:00"

CITY_RECORDS = [{"city_name": "Alba", "iata_code": "ALB", "latitude": "1.5", "longitude": "2.5",
                 "timezone": "Zone/Alba", "gmt": "5.5", "geoname_id": "42"}]
COUNTRY_RECORDS = [{"country_name": "Norland", "country_iso2": "NL", "country_iso3": "NLD",
                    "country_iso_numeric": "528", "population": "1000", "currency_name": "Crown",
                    "currency_code": "NLC", "fips_code": "NL", "phone_prefix": "+31"}]


def _folder(spark, pages):
    return write_tables(spark, {
        "city_pages": pages,
        "api_pages": [("cities", ts(1), api_page("cities", 0, CITY_RECORDS)),
                      ("countries", ts(1), api_page("countries", 0, COUNTRY_RECORDS))],
    })


def _load(spark, folder, previous=None):
    run_dir = tempfile.mkdtemp(prefix="citylake-run-") + "/run"
    jobs.ingest_cities(spark, folder, RUN_TS, run_dir, previous).collect()
    return run_dir, IN.read_run(spark, run_dir)


def test_golden_page_into_empty_tables(spark):
    folder = _folder(spark, [("https://atlas.example/alba", 200, ts(2), DETAIL)])
    _, t = _load(spark, folder)
    cities = {r["name"]: r for r in t["cities"].collect()}
    assert set(cities) == {"Alba", "Port Cado"}
    alba = cities["Alba"]
    assert (alba["city_rank"], alba["country"], alba["iata_code"], alba["gmt"], alba["geoname_id"]) == \
        (12, "Norland", "ALB", 6, 42)
    assert cities["Port Cado"]["city_rank"] is None
    assert t["registry"].filter(F.col("label_key").isNotNull()).count() == 7
    assert t["registry"].select("tab").distinct().count() == 4
    attrs = {(r["tab"], r["label_key"]): (r["description"], r["value"], r["link"])
             for r in t["city_attributes"].collect()}
    assert attrs == {("Scores", "overall score"): ("4.5/5 (Rank #12)", 0.9, None),
                     ("Scores", "cost"): ("$1,200 / mo", None, None),
                     ("Digital Nomad Guide", "continent"): ("Europe", None, "/europe"),
                     ("Cost of Living", "coffee"): ("$3", None, None)}
    assert sorted((r["type"], r["description"]) for r in t["pros_and_cons"].collect()) == \
        [("C", "Hilly"), ("P", "Safe")]
    assert [(r["description"], r["published_date"]) for r in t["reviews"].collect()] == \
        [("Quiet & calm", dt.date(2021, 3, 4))]
    weather = sorted((r["label_key"], r["month_number"], r["value"], r["description"])
                     for r in t["weather"].collect())
    assert weather == [("feels", 1, "9°C", "cold"), ("feels", 2, "14°C", "mild"),
                       ("rain", 1, "90mm", "wet"), ("rain", 2, None, None),
                       ("remote workers", 1, "120", None), ("remote workers", 2, "140", None)]
    assert [r["src"] for r in t["photos"].collect()] == ["/a.jpg"]
    assert sorted((r["city_key"], r["related_key"], r["type"]) for r in t["city_edges"].collect()) == \
        [("alba", "port cado", 0), ("alba", "port cado", 2)]
    countries = {r["name"]: r for r in t["countries"].collect()}
    assert countries["Norland"]["currency_code"] == "NLC" and countries["Norland"]["continent"] == "Europe"
    assert [(r["code"], r["name"]) for r in t["currencies"].collect()] == [("NLC", "Crown (Norland)")]


def test_rerun_with_the_same_pages_changes_nothing(spark):
    folder = _folder(spark, [("https://atlas.example/alba", 200, ts(2), DETAIL),
                             ("https://atlas.example/alba", 200, ts(3), DETAIL.replace("$3", "$4"))])
    first_dir, first = _load(spark, folder)
    _, second = _load(spark, folder, previous=first_dir)
    for name in IN.RUN_TABLES:
        if name in ("tabs", "attributes"):
            continue
        assert rows_of(second[name]) == rows_of(first[name]), name


def test_created_tables_replace_nothing(spark):
    folder = _load(spark, _folder(spark, [("https://atlas.example/alba", 200, ts(2), DETAIL)]))[0]
    assert IN.create_tables(spark, folder) == folder and IN.read_run(spark, folder)["cities"].count() == 2
    empty = IN.create_tables(spark, folder, force=True)
    assert IN.read_run(spark, empty)["cities"].count() == 0 and IN.read_run(spark, folder)["cities"].count() == 2


def test_late_page_does_not_overwrite_a_later_fetch(spark):
    newer = ("https://atlas.example/alba", 200, ts(5), variant("(Rank #12)", "(Rank #7)"))
    older = ("https://atlas.example/alba", 200, ts(4), variant("(Rank #12)", "(Rank #9)"))
    first_dir, _ = _load(spark, _folder(spark, [newer]))
    _, t = _load(spark, _folder(spark, [older]), previous=first_dir)
    alba = t["cities"].filter(F.col("name_key") == "alba").first()
    assert alba["city_rank"] == 7


def test_failed_and_skipped_pages_are_quarantined(spark):
    folder = _folder(spark, [("https://atlas.example/alba", 200, ts(2), DETAIL),
                             ("https://atlas.example/x", 500, ts(2), "oops"),
                             ("https://atlas.example/y", 200, ts(2), "<html>error</html>")])
    run_dir, _ = _load(spark, folder)
    q = spark.read.parquet(f"{run_dir}/quarantine")
    assert sorted((r["url"][-1], r["reason"], r["html"]) for r in q.collect()) == \
        [("x", "status", "oops"), ("y", "no_header", "<html>error</html>")]
    stats = spark.read.parquet(f"{run_dir}/stats").first()
    assert (stats["total"], stats["ok"], stats["skipped"], stats["failed"]) == (3, 1, 1, 1)


def test_first_load_from_created_empty_tables(spark):
    empty = tempfile.mkdtemp(prefix="citylake-empty-") + "/tables"
    IN.create_tables(spark, empty)
    IN.create_tables(spark, empty)
    assert IN.is_complete(spark, empty)
    assert all(df.count() == 0 for df in IN.read_run(spark, empty).values())
    folder = _folder(spark, [("https://atlas.example/alba", 200, ts(2), DETAIL)])
    _, t = _load(spark, folder, previous=empty)
    assert {r["name"] for r in t["cities"].collect()} == {"Alba", "Port Cado"}
    assert t["photos"].count() == 1 and t["reviews"].count() == 1


def test_partitioning_does_not_change_merges(spark):
    from conftest import data_dir

    folder = data_dir("odd")
    names = ["merge_cities", "merge_city_attributes", "append_new_reviews", "attribute_change_log",
             "rank_history", "stub_cities", "merge_currencies"]
    before = {n: rows_of(getattr(jobs, n)(spark, folder)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for n in names:
            assert rows_of(getattr(jobs, n)(spark, folder)) == before[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
