"""Summaries and integrity checks over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions import text as tx
from citylake.operators import report as R


def review_high_water(stored_reviews: DataFrame, stored_cities: DataFrame) -> DataFrame:
    """Latest stored review date per city, with its number of stored reviews."""
    marks = (stored_reviews.groupBy("id_city")
             .agg(F.max("published_date").alias("last_date"), F.count(F.lit(1)).alias("reviews"))
             .filter(F.col("last_date").isNotNull()))
    names = stored_cities.select(F.col("id").alias("id_city"), "name")
    return marks.join(names, "id_city", "left").select("id_city", "name", "last_date", "reviews")


def country_summary(stored_cities: DataFrame, stored_countries: DataFrame,
                    stored_attributes: DataFrame) -> DataFrame:
    """Per stored country with cities: cities, ranked cities, best rank and the
    mean overall-score fraction of its cities (cities without one ignored)."""
    scores = R.sum_scores(stored_attributes).select(F.col("id_city").alias("id"), "overall_value")
    countries = stored_countries.select(F.col("id").alias("id_country"),
                                        F.col("name").alias("country"), "continent")
    cities = stored_cities.select("id", "id_country", "city_rank").join(countries, "id_country")
    return (cities.join(scores, "id", "left")
            .groupBy("id_country", "country", "continent")
            .agg(F.count(F.lit(1)).alias("cities"), F.count("city_rank").alias("ranked"),
                 F.min("city_rank").alias("best_rank"), F.avg("overall_value").alias("avg_overall"))
            .drop("id_country"))


def approx_score_quantiles(stored_cities: DataFrame, stored_countries: DataFrame,
                           stored_attributes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the per-city overall-score fraction by continent.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so one large continent costs no more memory than a
    small one. With accuracy 10000 the rank error is at most 1/10000 of n.
    """
    scores = R.sum_scores(stored_attributes).filter(F.col("overall_value").isNotNull())
    cities = R.cities_with_country(stored_cities, stored_countries).select(
        F.col("id").alias("id_city"), "continent")
    vals = scores.join(cities.filter(F.col("continent").isNotNull()), "id_city")
    q = F.percentile_approx("overall_value", [0.25, 0.5, 0.75], accuracy)
    return (vals.groupBy("continent").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("continent", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


# ---- integrity ------------------------------------------------------------------

# Column length limits of the stored tables, in characters.
CITY_LENGTHS = {"name": 100, "iata_code": 3, "timezone": 100}
COUNTRY_LENGTHS = {"name": 50, "iso2": 2, "iso3": 3, "fips_code": 10, "phone_prefix": 100}
ATTRIBUTE_LENGTHS = {"attribute": 255, "description": 255, "url": 255}


def _duplicates(df: DataFrame, tbl: str, rule: str, value) -> DataFrame:
    v = df.select(value.cast("string").alias("row_key")).filter(F.col("row_key").isNotNull())
    return (v.groupBy("row_key").count().filter(F.col("count") >= 2)
            .select(F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"), "row_key"))


def _too_long(df: DataFrame, tbl: str, limits: dict, key: str) -> DataFrame:
    rows = df.select(F.col(key).cast("string").alias("row_key"), F.inline(F.array(*[
        F.struct(F.lit(f"length:{c}").alias("rule"), F.length(c).alias("len"),
                 F.lit(n).alias("limit")) for c, n in limits.items()])))
    return (rows.filter(F.col("len") > F.col("limit"))
            .select(F.lit(tbl).alias("tbl"), "rule", "row_key"))


def _missing_parent(child: DataFrame, fk: str, parent: DataFrame, tbl: str, rule: str,
                    key: str) -> DataFrame:
    c = child.filter(F.col(fk).isNotNull()).select(F.col(key).cast("string").alias("row_key"),
                                                   F.col(fk).alias("_fk"))
    p = parent.select(F.col("id").alias("_fk")).distinct()
    return (c.join(p, "_fk", "left_anti")
            .select(F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"), "row_key"))


# Of the tables that a load writes: unique columns, column lengths, allowed values, and where
# each reference leads. Rows are named by the first column.
LOADED_UNIQUE = [("currencies", "name"), ("countries", "iso2"), ("countries", "iso3"), ("countries", "iso_numeric"), ("cities", "iata_code")]
LOADED_LENGTHS = {
    "continents": ("name_key", {"name": 50}), "currencies": ("code", {"name": 50, "code": 10}),
    "countries": ("name_key", COUNTRY_LENGTHS), "cities": ("name_key", CITY_LENGTHS),
    "tabs": ("name", {"name": 100}), "attributes": ("label_key", {"label": 255}),
    "city_attributes": ("city_key", {"description": 255, "link": 255}), "pros_and_cons": ("city_key", {"description": 250}),
    "weather": ("city_key", {"value": 255, "description": 255}), "photos": ("city_key", {"src": 255})}
LOADED_VALUES = {"city_edges": ("city_key", "type", [0, 1, 2]), "pros_and_cons": ("city_key", "type", ["P", "C"])}
LOADED_REFERENCES = [
    ("countries", "continent", "continents", "name_key"), ("countries", "currency_code", "currencies", "code"),
    ("cities", "country", "countries", "name_key"), ("attributes", "tab", "tabs", "name"), ("city_edges", "related_key", "cities", "name_key"),
    *((t, "city_key", "cities", "name_key") for t in ("city_attributes", "pros_and_cons", "weather", "reviews", "photos", "city_edges"))]
# References by spelling are compared by name key.
SPELLED = ("continent", "country")
# How the tables and columns are called in reports of breaches.
REPORTED_TABLES = {"city_edges": "cities_relationships", "weather": "monthly_weathers_attributes"}
REPORTED_COLUMNS = {("attributes", "label"): "name", ("city_attributes", "link"): "url", ("weather", "value"): "attribute_value"}


def check_loaded_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Breaches in the twelve tables of a finished load, as (tbl, rule, row_key): values that should
    be unique, texts too long for their column, edge and pro or con types that do not exist, and
    references to rows that do not. NULLs break nothing."""
    label = lambda tbl, kind, column: (REPORTED_TABLES.get(tbl, tbl), f"{kind}:{REPORTED_COLUMNS.get((tbl, column), column)}")
    named = lambda df, key, tbl, kind, column: df.select(*[F.lit(x).alias(c) for x, c in zip(label(tbl, kind, column), ("tbl", "rule"))],
                                                         F.col(key).cast("string").alias("row_key"))
    parts = [_duplicates(tables[t], *label(t, "unique", c), F.col(c)) for t, c in LOADED_UNIQUE]
    parts += [named(tables[t].filter(F.length(c) > most), key, t, "length", c)
              for t, (key, limits) in LOADED_LENGTHS.items() for c, most in limits.items()]
    parts += [named(tables[t].filter(~F.col(c).isin(allowed)), key, t, "check", c) for t, (key, c, allowed) in LOADED_VALUES.items()]
    for t, column, parent, parent_key in LOADED_REFERENCES:
        key = LOADED_LENGTHS.get(t, ("city_key",))[0]
        child = tables[t].select(F.col(key).alias("key"), (tx.name_key(column) if column in SPELLED else F.col(column)).alias("ref"))
        missing = child.filter("ref is not null").join(tables[parent].select(F.col(parent_key).alias("ref")), "ref", "left_anti")
        parts.append(named(missing, "key", t, "foreign", column))
    # Labels of attributes and weather must be registered with their tab.
    known = tables["attributes"].select("tab", "label_key")
    for t, rows in (("city_attributes", tables["city_attributes"]), ("weather", tables["weather"].withColumn("tab", F.lit("Weather")))):
        rows = rows.withColumn("label_key", tx.name_key("label_key"))
        parts.append(named(rows.filter("label_key != ''").join(known, ["tab", "label_key"], "left_anti"), "city_key", t, "foreign", "attribute"))
    return reduce(DataFrame.unionByName, parts)


def check_constraints(stored_cities: DataFrame, stored_countries: DataFrame,
                      stored_attributes: DataFrame, stored_reviews: DataFrame) -> DataFrame:
    """Rows that break a unique key, a foreign key or a column length (NULLs
    exempt), as (tbl, rule, row_key)."""
    attrs = stored_attributes
    parts = [
        _duplicates(stored_cities, "cities", "unique:name", tx.name_key("name")),
        _duplicates(stored_cities, "cities", "unique:iata_code", F.col("iata_code")),
        _duplicates(stored_countries, "countries", "unique:name", tx.name_key("name")),
        _duplicates(stored_countries, "countries", "unique:iso2", F.col("iso2")),
        _duplicates(stored_countries, "countries", "unique:iso3", F.col("iso3")),
        _duplicates(stored_countries, "countries", "unique:iso_numeric", F.col("iso_numeric")),
        _missing_parent(stored_cities, "id_country", stored_countries, "cities",
                        "foreign_key:id_country", "id"),
        _missing_parent(attrs, "id_city", stored_cities, "city_attributes",
                        "foreign_key:id_city", "id_city"),
        _missing_parent(stored_reviews, "id_city", stored_cities, "reviews",
                        "foreign_key:id_city", "id_city"),
        _too_long(stored_cities, "cities", CITY_LENGTHS, "id"),
        _too_long(stored_countries, "countries", COUNTRY_LENGTHS, "id"),
        _too_long(attrs, "city_attributes", ATTRIBUTE_LENGTHS, "id_city"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
