"""Per-tab long tables selected from parsed page records.

Each function takes the output of :func:`citylake.operators.pages.parse_pages`
(one row per fetch) and returns one row per extracted item. All of them are
projections and ``explode``s: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions import text as tx

KEY = ["url", "fetched_at"]

RELATIONS = [("near", "near", 0), ("next", "next", 1), ("similar", "similar", 2)]


def _readable(parsed: DataFrame) -> DataFrame:
    """Pages that were read at all (status below 400 and a body).

    A tab is extracted from every such page that lists it, whether or not the
    page loads as a city; failed pages carry no parts, so they add nothing.
    """
    return parsed.filter(F.col("outcome") != "failed")


def parse_city_pages(parsed: DataFrame) -> DataFrame:
    """The nested city record in its public shape (internal positions removed)."""
    kv = "struct(x.label AS label, x.description AS description, x.value AS value, x.url AS url)"
    weather = "struct(x.label AS label, x.cells AS cells)"
    keep = F.col("outcome").isin("ok", "partial")

    def gated(c):
        return F.when(keep, c)

    return parsed.select(
        "url", "fetched_at", "outcome",
        F.when(keep, F.col("errors")).otherwise(F.array().cast(schemas.ERRORS)).alias("errors"),
        *[gated(F.col(c)).alias(c) for c in ("city", "country", "continent", "rank", "tabs")],
        *[gated(F.expr(f"transform({c}, x -> {kv})")).alias(c)
          for c in ("scores", "guide", "cost_of_living")],
        gated(F.col("pros")).alias("pros"), gated(F.col("cons")).alias("cons"),
        gated(F.col("reviews")).alias("reviews"),
        gated(F.expr(f"transform(weather, x -> {weather})")).alias("weather"),
        *[gated(F.col(c)).alias(c) for c in ("photos", "near", "next", "similar")],
    )


def extract_header(parsed: DataFrame) -> DataFrame:
    """City (h1) and country (h2) of every page that has a header element.

    Pages without rank, continent or menu still have a header, so they are read
    here too; only pages with no header element give no row.
    """
    return parsed.filter(F.col("city").isNotNull()).select(*KEY, "city", "country")


def extract_tabs(parsed: DataFrame) -> DataFrame:
    return _readable(parsed).select(*KEY, F.explode("tabs").alias("tab"))


def _key_values(parsed: DataFrame, column: str, with_value: bool) -> DataFrame:
    rows = _readable(parsed).select(*KEY, F.explode(column).alias("r"))
    cols = [*KEY, F.col("r.pos").alias("pos"), F.col("r.label").alias("label"),
            F.col("r.description").alias("description")]
    cols.append(F.col("r.value").alias("value") if with_value else F.col("r.url").alias("link"))
    return rows.select(*cols)


def extract_scores(parsed: DataFrame) -> DataFrame:
    return _key_values(parsed, "scores", True)


def extract_guide(parsed: DataFrame) -> DataFrame:
    return _key_values(parsed, "guide", False)


def extract_cost_of_living(parsed: DataFrame) -> DataFrame:
    return _key_values(parsed, "cost_of_living", False)


def extract_pros_cons(parsed: DataFrame) -> DataFrame:
    """Pros (type P) and cons (type C) with their position within the type.

    One pass over the parsed pages: both lists are exploded from one array, so
    the parsing stage runs once even though the result mixes two tabs.
    """
    lists = F.array(F.struct(F.lit("P").alias("type"), F.col("pros").alias("items")),
                    F.struct(F.lit("C").alias("type"), F.col("cons").alias("items")))
    rows = _readable(parsed).select(*KEY, F.inline(lists))
    return rows.select(*KEY, "type", F.posexplode("items").alias("pos", "description"))


def extract_reviews(parsed: DataFrame) -> DataFrame:
    rows = _readable(parsed).select(*KEY, F.posexplode("reviews").alias("pos", "r"))
    return rows.select(*KEY, "pos", F.col("r.description").alias("description"),
                       F.col("r.published_date").alias("date_text"),
                       tx.review_date(F.col("r.published_date")).alias("published_date"))


def extract_weather(parsed: DataFrame) -> DataFrame:
    rows = _readable(parsed).select(*KEY, F.explode("weather").alias("w"))
    cells = rows.select(*KEY, F.col("w.label").alias("label"),
                        F.posexplode("w.cells").alias("i", "c"))
    return cells.select(*KEY, "label", (F.col("i") + 1).alias("month_number"),
                        F.col("c.value").alias("value"), F.col("c.description").alias("description"))


def extract_photos(parsed: DataFrame) -> DataFrame:
    return _readable(parsed).select(*KEY, F.posexplode("photos").alias("pos", "src"))


def extract_related(parsed: DataFrame) -> DataFrame:
    """Near, Next and Similar names with their position within the relation."""
    rows = _readable(parsed).select(*KEY, F.inline(related_lists()))
    return rows.select(*KEY, "relation", F.posexplode("names").alias("pos", "name"))


def related_lists():
    """The three related-city lists of a page as one array of (relation, type, names)."""
    return F.array(*[F.struct(F.lit(rel).alias("relation"), F.lit(t).cast("tinyint").alias("type"),
                              F.col(c).alias("names"))
                     for rel, c, t in RELATIONS])


def extract_rank(parsed: DataFrame) -> DataFrame:
    """Rank of every page with a (Rank #n) mark, whatever else the page lacks."""
    return parsed.filter(F.col("rank").isNotNull()).select(*KEY, "rank")


def extract_continent(parsed: DataFrame) -> DataFrame:
    """Guide continent of every page that has the guide table."""
    return parsed.filter(F.col("continent").isNotNull()).select(*KEY, "continent")
