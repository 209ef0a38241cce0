"""Closest names, stable ids and loaded-table checks, each against a plain statement of the rule. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from citylake import schemas
from citylake.operators import report as R
from citylake.operators import stored as ST
from citylake.operators.near_names import closest_names
from citylake.plans import jobs
from citylake.sources.archive import append_archive
from conftest import data_dir, rows_of


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_comparing_all(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abc ", k=rng.randint(1, 9))).strip() + "x" for _ in range(1000)]
    missed = [("city", n, k) for k, n in enumerate(sorted(set(names[:400])) + ["São Paulo", "zzzzzzzzz", "a"])]
    known = [(rng.choice(["city", "city", "country"]), n) for n in names[400:]] + [("city", "SAO PAULO"), ("city", None), ("city", "Sao  Paolo")]
    found = closest_names(spark.createDataFrame(missed, "kind string, name string, pages long"),
                          spark.createDataFrame(known, "kind string, name string"))
    key = {"São Paulo": "sao paulo"}
    expected = []
    for kind, name, pages in missed:
        all_ = {n: edits(key.get(name, name.lower()), n.lower()) for k, n in known if k == kind and n}
        least = min(all_.values())
        expected += [(kind, name, n, least, pages) for n, d in all_.items() if d == least <= 2]
    assert rows_of(found.select("kind", "name", "candidate", "distance", "pages")) == sorted(expected, key=repr)


def test_every_breach_of_a_loaded_table_is_found(spark):
    long = "x" * 300
    rows = {name: [] for name in schemas.RUN_SCHEMAS}
    row = lambda table, /, **values: rows[table].append(tuple(values.get(c) for c in schemas.RUN_SCHEMAS[table].names))
    row("continents", name_key="europe", name="Europe")
    row("continents", name_key="long", name=long)
    row("currencies", code="EUR", name="Euro"), row("currencies", code=long, name="Euro"), row("currencies", code="L", name=long)
    row("countries", name_key="a", name="A", continent="EUROPE", iso2="AA", iso3="AAA", iso_numeric=1, currency_code="EUR")
    row("countries", name_key="b", name=long, continent="Nowhere", iso2="AA", iso3="AAA", iso_numeric=1, currency_code="??", fips_code=long, phone_prefix=long)
    row("countries", name_key="c", iso2="CCC", iso3="CCCC")
    row("cities", name_key="p", name="P", country="Á", iata_code="PPP"), row("cities", name_key="q", name=long, country="Z", iata_code="PPP", timezone=long)
    row("cities", name_key="r", iata_code="RRRR")
    row("tabs", name="Scores"), row("tabs", name="Weather"), row("tabs", name=long)
    row("attributes", tab="Scores", label_key="fun", label="Fun"), row("attributes", tab="None", label_key="odd", label=long)
    row("attributes", tab="Weather", label_key="feels", label="Feels")
    row("city_attributes", city_key="p", tab="Scores", label_key="fun"), row("city_attributes", city_key="?", tab="Scores", label_key="new", description=long, link=long)
    row("pros_and_cons", city_key="p", type="P"), row("pros_and_cons", city_key="?", type="p", description=long)
    row("weather", city_key="p", label_key="feels"), row("weather", city_key="?", label_key="fog", value=long, description=long)
    row("reviews", city_key="?"), row("photos", city_key="?", src=long)
    row("city_edges", city_key="p", related_key="q", type=2), row("city_edges", city_key="?", related_key="!", type=3)
    tables = {name: spark.createDataFrame(r, schemas.RUN_SCHEMAS[name]) for name, r in rows.items()}
    weather, edges = "monthly_weathers_attributes", "cities_relationships"
    expected = [
        ("currencies", "unique:name", "Euro"), ("countries", "unique:iso2", "AA"), ("countries", "unique:iso3", "AAA"), ("countries", "unique:iso_numeric", "1"),
        ("cities", "unique:iata_code", "PPP"), ("continents", "length:name", "long"), ("currencies", "length:code", long), ("currencies", "length:name", "L"),
        *(("countries", f"length:{c}", "b") for c in ("name", "fips_code", "phone_prefix")), ("countries", "length:iso2", "c"), ("countries", "length:iso3", "c"),
        ("cities", "length:name", "q"), ("cities", "length:timezone", "q"), ("cities", "length:iata_code", "r"), ("tabs", "length:name", long),
        ("attributes", "length:name", "odd"), ("city_attributes", "length:description", "?"), ("city_attributes", "length:url", "?"),
        ("pros_and_cons", "length:description", "?"), (weather, "length:attribute_value", "?"), (weather, "length:description", "?"), ("photos", "length:src", "?"),
        ("pros_and_cons", "check:type", "?"), (edges, "check:type", "?"), ("countries", "foreign:continent", "b"), ("countries", "foreign:currency_code", "b"),
        ("cities", "foreign:country", "q"), ("attributes", "foreign:tab", "odd"), (edges, "foreign:related_key", "?"),
        *((t, "foreign:city_key", "?") for t in ("city_attributes", "pros_and_cons", weather, "reviews", "photos", edges)),
        ("city_attributes", "foreign:attribute", "?"), (weather, "foreign:attribute", "?")]
    assert rows_of(ST.check_loaded_tables(tables)) == sorted(expected, key=repr)


def test_a_right_load_breaks_no_reference(spark):
    found = jobs.check_loaded_tables(spark, data_dir("odd"))
    assert found.filter("rule like 'foreign%' or rule like 'check%'").collect() == []


def test_report_changes(spark):
    report = lambda *rows: spark.createDataFrame(rows, "city string, country string, rank int, cost string")
    old = report(("Álba", "N", 1, None), ("Brio", "N", 2, "$1"), ("Gone", "N", 3, None), (None, "N", 4, None))
    new = report(("alba", "N", 1, None), ("Brio", "N", 2, None), ("New", "N", 3, "$2"), ("X", None, 4, None))
    assert rows_of(R.compare_reports(old, new, ("rank", "cost"))) == sorted([
        ("brio", "changed", 2, 2, "$1", None), ("gone", "removed", 3, None, None, None), ("new", "added", None, 3, None, "$2")], key=repr)


def test_archive_files_follow_the_volume_of_a_day(spark, out_dir):
    pages = jobs._t(spark, data_dir("sf0.001"), "city_pages")
    append_archive(pages, f"{out_dir}/few")
    append_archive(pages, f"{out_dir}/many", file_chars=20_000)
    days = pages.select(F.to_date("fetched_at")).distinct().count()
    files = lambda name: len(spark.read.parquet(f"{out_dir}/{name}").inputFiles())
    assert files("few") == days
    largest = (spark.read.parquet(f"{out_dir}/many").groupBy(F.input_file_name())
               .agg(F.sum(F.coalesce(F.length("html"), F.lit(0))).alias("chars")).agg(F.max("chars")).first()[0])
    assert files("many") > days and largest < 200_000


def test_parts_of_names_are_not_broadcast(spark):
    """What is left of names after deletions is far larger than the names: joined by shuffle, in many tasks."""
    names = spark.createDataFrame([("city", "Alba"), ("city", "Brio")], "kind string, name string")
    plan = closest_names(names, names)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "rest#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
