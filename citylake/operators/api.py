"""Paged responses of the geographic API: flattening, lookups and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions import text as tx

NAME_FIELD = {"countries": "country_name", "cities": "city_name"}
FIELDS = {"countries": schemas.COUNTRY_FIELDS, "cities": schemas.CITY_FIELDS}


def scan_api_pages(api_pages: DataFrame) -> DataFrame:
    """One row per served record: resource, page_offset, pos, name, fields.

    ``fields`` is the record as a map from field name to string (JSON null kept
    as NULL). Bodies that are not valid JSON give no rows. Identical repeated
    responses count once; if one offset was served twice with different bodies,
    the later fetch wins, so (resource, page_offset, pos) is a key. Responses that
    state no offset can't be copies of each other unless fetched at the same time:
    their records stay, with a NULL ``page_offset``.
    """
    body = F.from_json("body", schemas.API_BODY)
    pages = (api_pages.dropDuplicates(["resource", "fetched_at", "body"])
             .select("resource", "fetched_at", body.alias("b")))
    records = pages.select("resource", "fetched_at",
                           F.col("b.pagination.offset").alias("page_offset"),
                           F.posexplode("b.data").alias("pos", "fields"))
    name = (F.when(F.col("resource") == "countries", F.col("fields")["country_name"])
            .when(F.col("resource") == "cities", F.col("fields")["city_name"]))
    records = records.select("resource", "fetched_at", "page_offset",
                             F.col("pos").cast("int").alias("pos"), name.alias("name"), "fields")
    latest = F.max_by(F.struct("name", "fields"), "fetched_at")
    unplaced = F.when(F.col("page_offset").isNull(), F.col("fetched_at"))
    return (records.groupBy("resource", "page_offset", "pos", unplaced.alias("unplaced")).agg(latest.alias("r"))
            .select("resource", "page_offset", "pos", F.col("r.name").alias("name"),
                    F.col("r.fields").alias("fields")))


def build_lookup(records: DataFrame, resource: str) -> DataFrame:
    """The lookup of one resource: one row per exact name, the last record by
    (page_offset, pos) winning as a whole; NULL names are dropped.

    Columns are the resource's record fields, as strings.
    """
    fields = FIELDS[resource]
    rec = records.filter((F.col("resource") == resource) & F.col("name").isNotNull())
    last = F.max_by(F.col("fields"), F.struct("page_offset", "pos"))
    won = rec.groupBy("name").agg(last.alias("fields"))
    return won.select(F.col("name").alias(fields[0]),
                      *[F.col("fields")[f].alias(f) for f in fields[1:]])


def lookup_duplicates(records: DataFrame) -> DataFrame:
    """Names served in more than one record, with the number of records, of
    distinct versions, and where the winning record sits."""
    version = F.array_sort(F.map_entries("fields"))
    return (records.filter(F.col("name").isNotNull())
            .groupBy("resource", "name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(version).alias("versions"),
                 F.max(F.struct("page_offset", "pos")).alias("last"))
            .filter(F.col("records") >= 2)
            .select("resource", "name", "records", "versions",
                    F.col("last.page_offset").alias("last_offset"),
                    F.col("last.pos").alias("last_pos")))


def validate_api_pages(api_pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """Check every stored response against the expected shape.

    Valid when the resource is known, the body is a JSON object whose
    pagination.offset is an integer and whose data is an array of objects, each
    with a non-NULL name field. ``problem`` names the first failed check.
    """
    pages = api_pages.dropDuplicates(["resource", "fetched_at", "body"])
    offset_text = F.get_json_object("body", "$.pagination.offset")
    offset_is_text = F.expr("schema_of_variant(try_variant_get(try_parse_json(body), '$.pagination.offset', 'variant')) = 'STRING'")
    as_object = F.from_json("body", "map<string,string>")
    data = F.from_json(F.get_json_object("body", "$.data"), "array<string>")
    elems = F.from_json(F.get_json_object("body", "$.data"), "array<map<string,string>>")
    name_field = F.when(F.col("resource") == "countries", "country_name").otherwise("city_name")
    checked = pages.select(
        "resource", "fetched_at",
        as_object.isNotNull().alias("is_object"),
        "body", offset_text.alias("offset_text"), F.coalesce(offset_is_text, F.lit(False)).alias("offset_is_text"),
        data.alias("data"), elems.alias("elems"), name_field.alias("name_field"))
    is_int = F.col("offset_text").rlike(r"^-?[0-9]+$") & ~F.col("offset_is_text")
    objects_ok = (F.size("data") == F.size("elems")) & F.forall(
        "data", lambda x: F.ltrim(x).startswith("{"))
    names_ok = F.forall("elems", lambda m: m[F.col("name_field")].isNotNull())
    problem = (F.when(~F.col("resource").isin("countries", "cities"), "unknown resource")
               .when(~F.col("is_object"), "body is not a JSON object")
               .when(~is_int | F.col("offset_text").isNull(), "pagination.offset is not an integer")
               .when(F.col("data").isNull(), "data is not an array")
               .when(~F.coalesce(objects_ok, F.lit(False)), "data holds a non-object")
               .when(~F.coalesce(names_ok, F.lit(False)), "a record has no name"))
    return checked.select(
        "resource", "fetched_at",
        F.when(is_int, F.col("offset_text").try_cast("bigint")).alias("page_offset"),
        problem.isNull().alias("valid"),
        F.when(F.col("data").isNotNull(), F.size("data")).alias("records"),
        problem.alias("problem"), *(["body"] if keep_body else []))


# ---- enrichment -------------------------------------------------------------

def country_columns(lookup: DataFrame) -> DataFrame:
    """Typed country lookup columns keyed by exact country name."""
    return lookup.select(
        F.col("country_name").alias("lk_country"),
        F.col("country_iso2").alias("iso2"), F.col("country_iso3").alias("iso3"),
        tx.to_int("country_iso_numeric", "smallint").alias("iso_numeric"),
        tx.to_int("population", "bigint").alias("population"),
        "fips_code", "phone_prefix", "currency_code", "currency_name")


def city_columns(lookup: DataFrame) -> DataFrame:
    """Typed city lookup columns keyed by exact city name."""
    return lookup.select(
        F.col("city_name").alias("lk_city"), "iata_code",
        tx.to_double("latitude").alias("latitude"), tx.to_double("longitude").alias("longitude"),
        "timezone", tx.round_half_away("gmt", "smallint").alias("gmt"),
        tx.to_int("geoname_id", "int").alias("geoname_id"))


def enrich_country(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add country codes, population and currency by exact country name.

    The lookup has one row per country of the API. The join is not forced to
    broadcast: adaptive execution measures the lookup at run time and
    broadcasts it when it is under the broadcast threshold, else shuffles.
    A miss keeps the row, with ``matched`` false.
    """
    lk = country_columns(lookup)
    joined = pages.join(lk, pages["country"] == lk["lk_country"], "left")
    return joined.select(
        "url", "fetched_at", "country", F.col("lk_country").isNotNull().alias("matched"),
        "iso2", "iso3", "iso_numeric", "population", "fips_code", "phone_prefix",
        "currency_code", tx.currency_label("currency_name", "country").alias("currency_label"))


def enrich_city(pages: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add airport code, coordinates, time zone and offset by exact city name.

    The city lookup grows with the API, so the join is left to adaptive
    execution: it broadcasts the lookup while its measured size is under the
    threshold and keeps a shuffle join when it is not. A miss keeps the row,
    with ``matched`` false.
    """
    lk = city_columns(lookup)
    joined = pages.join(lk, pages["city"] == lk["lk_city"], "left")
    return joined.select(
        "url", "fetched_at", "city", F.col("lk_city").isNotNull().alias("matched"),
        "iata_code", "latitude", "longitude", "timezone", "gmt", "geoname_id")


def unmatched_lookups(pages: DataFrame, country_lookup: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """City and country names on loaded pages that the lookups do not know."""
    names = pages.select(
        F.inline(F.array(F.struct(F.lit("city").alias("kind"), F.col("city").alias("name")),
                         F.struct(F.lit("country").alias("kind"), F.col("country").alias("name")))))
    counts = names.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("pages"))
    known = (city_lookup.select(F.lit("city").alias("kind"), F.col("city_name").alias("name"))
             .unionByName(country_lookup.select(F.lit("country").alias("kind"),
                                                F.col("country_name").alias("name"))))
    return counts.join(known, ["kind", "name"], "left_anti")
