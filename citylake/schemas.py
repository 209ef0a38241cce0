"""Declared schemas of the input tables, the parsed page record and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- inputs ---------------------------------------------------------------
CITY_PAGES = struct(("url", S), ("status", I), ("fetched_at", TS), ("html", S))
ARRIVING_PAGES = T.StructType([T.StructField("arrived_at", TS), *CITY_PAGES])
LISTING_PAGES = struct(("url", S), ("fetched_at", TS), ("html", S))
API_PAGES = struct(("resource", S), ("fetched_at", TS), ("body", S))

STORED_COUNTRIES = struct(
    ("id", L), ("name", S), ("continent", S), ("iso2", S), ("iso3", S),
    ("iso_numeric", T.ShortType()), ("population", L), ("currency_code", S),
    ("currency_name", S), ("fips_code", S), ("phone_prefix", S),
    ("created_on", TS), ("updated_on", TS))
STORED_CITIES = struct(
    ("id", L), ("name", S), ("city_rank", I), ("id_country", L), ("iata_code", S),
    ("latitude", D), ("longitude", D), ("timezone", S), ("gmt", T.ShortType()),
    ("geoname_id", I), ("created_on", TS), ("updated_on", TS))
STORED_ATTRIBUTES = struct(
    ("id_city", L), ("tab", S), ("attribute", S), ("attribute_value", D),
    ("description", S), ("url", S), ("created_on", TS), ("updated_on", TS))
STORED_REVIEWS = struct(
    ("id_city", L), ("description", S), ("published_date", T.DateType()),
    ("created_on", TS))

TABLES = {
    "city_pages": CITY_PAGES,
    "arriving_pages": ARRIVING_PAGES,
    "listing_pages": LISTING_PAGES,
    "api_pages": API_PAGES,
    "stored_countries": STORED_COUNTRIES,
    "stored_cities": STORED_CITIES,
    "stored_attributes": STORED_ATTRIBUTES,
    "stored_reviews": STORED_REVIEWS,
}

# ---- API records ----------------------------------------------------------
COUNTRY_FIELDS = ("country_name", "country_iso2", "country_iso3", "country_iso_numeric",
                  "population", "currency_name", "currency_code", "fips_code",
                  "phone_prefix")
CITY_FIELDS = ("city_name", "iata_code", "latitude", "longitude", "timezone", "gmt",
               "geoname_id")
API_BODY = struct(
    ("pagination", struct(("offset", L), ("count", L), ("total", L))),
    ("data", T.ArrayType(T.MapType(S, S, True), True)))

# ---- parsed page record ----------------------------------------------------
KEY_VALUE = T.ArrayType(struct(("pos", I), ("label", S), ("description", S),
                               ("value", D), ("url", S)))
STRINGS = T.ArrayType(S)
REVIEWS = T.ArrayType(struct(("description", S), ("published_date", S)))
WEATHER = T.ArrayType(struct(
    ("pos", I), ("label", S),
    ("cells", T.ArrayType(struct(("month", S), ("value", S), ("description", S))))))
ERRORS = T.ArrayType(struct(("tab", S), ("message", S)))

PARSED_PAGE = struct(
    ("url", S), ("fetched_at", TS), ("status", I), ("outcome", S), ("reason", S),
    ("errors", ERRORS), ("city", S), ("country", S), ("continent", S), ("rank", I),
    ("tabs", STRINGS), ("scores", KEY_VALUE), ("guide", KEY_VALUE),
    ("cost_of_living", KEY_VALUE), ("pros", STRINGS), ("cons", STRINGS),
    ("reviews", REVIEWS), ("weather", WEATHER), ("photos", STRINGS),
    ("near", STRINGS), ("next", STRINGS), ("similar", STRINGS))

# The same record as the page reader returns it: labels, bars and weather cells as they stand.
RAW_ROWS = T.ArrayType(struct(("pos", I), ("label", S), ("description", S), ("style", S), ("url", S)))
RAW_WEATHER = T.ArrayType(struct(("pos", I), ("label", S), ("cells", T.ArrayType(struct(
    ("month", S), ("metric", S), ("plain", S), ("parts", STRINGS))))))
RAW_TYPES = {"scores": RAW_ROWS, "guide": RAW_ROWS, "cost_of_living": RAW_ROWS, "weather": RAW_WEATHER}
RAW_PAGE = T.StructType([T.StructField(f.name, RAW_TYPES.get(f.name, f.dataType)) for f in PARSED_PAGE])
RAW_PAGE_WITH_HTML = T.StructType(RAW_PAGE.fields + [T.StructField("bad_html", S, True)])

LISTING_TILES = struct(("listing_url", S), ("fetched_at", TS), ("pos", I), ("slug", S),
                       ("href", S), ("has_link", T.BooleanType()))

# ---- tables written by a load run ---------------------------------------------
SEQ = struct(("fetched_at", TS), ("url", S))
SH, TINY, DATE = T.ShortType(), T.ByteType(), T.DateType()

RUN_SCHEMAS = {
    "continents": struct(("name_key", S), ("name", S)),
    "currencies": struct(("code", S), ("name", S)),
    "countries": struct(("name_key", S), ("name", S), ("continent", S), ("iso2", S), ("iso3", S),
                        ("iso_numeric", SH), ("population", L), ("currency_code", S),
                        ("fips_code", S), ("phone_prefix", S), ("created_on", TS), ("updated_on", TS)),
    "cities": struct(("name_key", S), ("name", S), ("city_rank", I), ("country", S), ("iata_code", S),
                     ("latitude", D), ("longitude", D), ("timezone", S), ("gmt", SH), ("geoname_id", I),
                     ("created_on", TS), ("updated_on", TS), ("last_seq", SEQ)),
    "tabs": struct(("name", S)),
    "attributes": struct(("tab", S), ("label_key", S), ("label", S)),
    "city_attributes": struct(("city_key", S), ("tab", S), ("label_key", S), ("value", D),
                              ("description", S), ("link", S), ("created_on", TS), ("updated_on", TS),
                              ("last_seq", SEQ)),
    "pros_and_cons": struct(("city_key", S), ("type", S), ("description_key", S), ("description", S),
                            ("created_on", TS)),
    "weather": struct(("city_key", S), ("label_key", S), ("month_number", I), ("value", S),
                      ("description", S), ("created_on", TS), ("last_seq", SEQ)),
    "reviews": struct(("city_key", S), ("description", S), ("published_date", DATE), ("created_on", TS)),
    "photos": struct(("city_key", S), ("src_key", S), ("src", S), ("created_on", TS)),
    "city_edges": struct(("city_key", S), ("related_key", S), ("type", TINY), ("created_on", TS)),
}
