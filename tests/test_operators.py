"""Operators against brute-force versions on small rows built here (all made up)."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from pyspark.sql import functions as F

from citylake.functions import text as tx
from citylake.operators import api as A
from citylake.operators import merge as M
from citylake.operators import stored as ST
from conftest import data_dir
from tables_fixture import api_page, ts


def _walk_rows(spark, n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(keys)}"
        at = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rnd.randrange(60 * 24 * 5))
        value = rnd.choice([None, rnd.randrange(5)])
        rows.append((key, at, f"u{i % 7}", value))
    return spark.createDataFrame(rows, "k string, fetched_at timestamp_ntz, url string, v int")


def test_name_keys(spark):
    df = spark.createDataFrame([("  São\xa0Paulo ",), ("sao paulo",), ("CÔTE d'Ivoire",), (None,)], "n string")
    keys = [r[0] for r in df.select(tx.name_key("n")).collect()]
    assert keys == ["sao paulo", "sao paulo", "cote d'ivoire", None]
    again = df.select(tx.name_key("n").alias("k")).select(tx.name_key("k")).collect()
    assert [r[0] for r in again] == keys


def test_numbers_and_dates(spark):
    df = spark.createDataFrame([("5.5", "width:85%", "2021-3-4"), ("-5.5", "width:85%;", "n/a"),
                                ("x", "width:", "2021-03-04"), (None, None, None)], "g string, s string, d string")
    out = df.select(tx.round_half_away("g").alias("g"), tx.bar_fraction("s").alias("b"),
                    tx.review_date("d").alias("d")).collect()
    assert [r["g"] for r in out] == [6, -6, None, None]
    assert [r["b"] for r in out] == [0.85, None, None, None]
    assert [r["d"] for r in out] == [dt.date(2021, 3, 4), None, dt.date(2021, 3, 4), None]


def test_api_validation_marks_bad_responses(spark):
    good = api_page("cities", 0, [{"city_name": "A"}])
    rows = [("cities", ts(1, 1), good),
            ("cities", ts(1, 2), "{not json"),
            ("cities", ts(1, 3), '{"pagination": {"offset": "x"}, "data": []}'),
            ("cities", ts(1, 4), '{"pagination": {"offset": 5}, "data": [1, 2]}'),
            ("cities", ts(1, 5), '{"pagination": {"offset": 5}, "data": [{"city_name": null}]}'),
            ("airports", ts(1, 6), good),
            ("cities", ts(1, 1), good)]
    df = spark.createDataFrame(rows, "resource string, fetched_at timestamp_ntz, body string")
    out = {(r["resource"], r["fetched_at"].hour): r for r in A.validate_api_pages(df).collect()}
    assert len(out) == 6
    assert out[("cities", 1)]["valid"] and out[("cities", 1)]["records"] == 1
    assert [out[("cities", h)]["valid"] for h in (2, 3, 4, 5)] == [False] * 4
    assert out[("cities", 3)]["page_offset"] is None and out[("cities", 4)]["page_offset"] == 5
    assert not out[("airports", 6)]["valid"]
    # Records: the good page's one, and for offset 5 the later fetch's one (the
    # earlier body's data holds no objects and gives no records).
    assert A.scan_api_pages(df).filter(F.col("resource") == "cities").count() == 2


def test_check_constraints_finds_each_rule(spark):
    cities = spark.createDataFrame(
        [(1, "Alba", 1, 10, "AAA", None, None, "z" * 101, None, None, ts(1), None),
         (2, "alba ", 2, 99, "AAA", None, None, None, None, None, ts(1), None)],
        "id long, name string, city_rank int, id_country long, iata_code string, latitude double, "
        "longitude double, timezone string, gmt smallint, geoname_id int, created_on timestamp_ntz, "
        "updated_on timestamp_ntz")
    countries = spark.createDataFrame(
        [(10, "Norland", "Europe", "NLX", "NLD", 1, 5, None, None, None, None, ts(1), None)],
        "id long, name string, continent string, iso2 string, iso3 string, iso_numeric smallint, "
        "population long, currency_code string, currency_name string, fips_code string, "
        "phone_prefix string, created_on timestamp_ntz, updated_on timestamp_ntz")
    attrs = spark.createDataFrame([(3, "Scores", "Cost", 0.5, "x", None, ts(1), None)],
                                  "id_city long, tab string, attribute string, attribute_value double, "
                                  "description string, url string, created_on timestamp_ntz, updated_on timestamp_ntz")
    reviews = spark.createDataFrame([(1, "ok", dt.date(2021, 1, 1), ts(1)), (7, "x", None, ts(1))],
                                    "id_city long, description string, published_date date, created_on timestamp_ntz")
    got = {(r["tbl"], r["rule"], r["row_key"]) for r in
           ST.check_constraints(cities, countries, attrs, reviews).collect()}
    assert got == {("cities", "unique:name", "alba"), ("cities", "unique:iata_code", "AAA"),
                   ("cities", "foreign_key:id_country", "2"), ("cities", "length:timezone", "1"),
                   ("countries", "length:iso2", "10"), ("city_attributes", "foreign_key:id_city", "3"),
                   ("reviews", "foreign_key:id_city", "7")}


def test_quartile_ranks_are_close(spark):
    from citylake.plans import jobs
    from citylake.operators import report as R

    folder = data_dir("sf0.1")
    cities, countries, attrs = (spark.read.parquet(f"{folder}/{t}.parquet")
                                for t in ("stored_cities", "stored_countries", "stored_attributes"))
    values = (R.sum_scores(attrs).filter(F.col("overall_value").isNotNull())
              .join(R.cities_with_country(cities, countries).select(F.col("id").alias("id_city"), "continent"),
                    "id_city").filter(F.col("continent").isNotNull()))
    by = defaultdict(list)
    for r in values.collect():
        by[r["continent"]].append(r["overall_value"])
    for r in jobs.approx_score_quantiles(spark, folder).collect():
        vals = sorted(by[r["continent"]])
        assert r["n"] == len(vals)
        tol = max(1, int(0.01 * len(vals)))
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            exact = max(1, math.ceil(p * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


def test_cost_of_living_by_continent_counts(spark):
    from citylake.plans import jobs

    out = jobs.cost_of_living_by_continent(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert rows and all(r["min_price"] <= r["median_price"] <= r["max_price"] for r in rows)
    assert out.groupBy("continent", "label_key").count().filter("count > 1").count() == 0


def test_name_key_agrees_with_unicode_decomposition(spark):
    import unicodedata

    from hypothesis import given, settings
    from hypothesis import strategies as st

    letters = st.text(alphabet=st.sampled_from(
        [chr(c) for c in range(0x41, 0x5B)] + [chr(c) for c in range(0xC0, 0x180)] + [" ", "\xa0", "-"]),
        min_size=0, max_size=12)

    def python_key(s: str) -> str:
        s = s.replace("\xa0", " ").strip().lower()
        out = []
        for ch in s:
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            out.append(base if len(base) == 1 else ch)
        return "".join(out)

    samples = []

    @settings(max_examples=200, deadline=None)
    @given(letters)
    def collect(s):
        samples.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in samples], "n string")
    got = [r[0] for r in df.select(tx.name_key("n")).collect()]
    # Java lower-cases a few letters differently from Python (dotted I), so only
    # letters whose lower case is one character are compared.
    for s, k in zip(samples, got):
        if all(len(c.lower()) == 1 for c in s):
            assert k == python_key(s), s


def _pages_with_weather(spark, pages):
    """Pages (hour, city, labels with their values by month) of made-up climate tables."""
    rows = [(f"u{h}", ts(1, h), c, [(i, label, [(None, v, None) for v in values]) for i, (label, values) in enumerate(table)])
            for h, c, table in pages]
    return spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, city_key string, weather array<struct<pos:int,label:string,"
                                       "cells:array<struct<month:string,value:string,description:string>>>>")


def test_weather_is_unfolded_once_for_pages_with_the_same_labels(spark):
    rnd = random.Random(3)
    pages = [(h, rnd.choice("ab"), [(rnd.choice(["Rain", "rain ", "Sun"]), [f"{h}.{i}" for i in range(rnd.randint(0, 3))])
                                   for _ in range(rnd.randint(0, 2))]) for h in range(24)]
    expected = {}
    for _, city, table in pages:
        for label, values in table:
            expected |= {(city, label.strip().lower(), i): v for i, v in enumerate(values, 1)}
    merged = M.merge_weather(_pages_with_weather(spark, pages), "2026-07-01")
    assert {(r.city_key, r.label_key, r.month_number): r.value for r in merged.collect()} == expected
    same = _pages_with_weather(spark, [(h, "a", [("Rain", [str(h)])]) for h in range(9)])
    assert [r.url for r in M.latest_by_labels(same, ["weather"], [F.col("weather.label")]).collect()] == ["u8"]
