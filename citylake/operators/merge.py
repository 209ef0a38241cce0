"""Incremental merges of one run of pages into the stored tables.

A run is a set of fetched pages; within a run, pages are ordered by
``seq = (fetched_at, url)`` and items within a page by their position. Every
merge is ``(stored, incoming, run_ts) -> new table`` computed with set
operations: winners per key with ``min_by``/``max_by`` over ``seq`` (map-side
partial aggregation, so a hot key never lands whole in one task), then one full
outer or anti join with the stored rows on the key. Nothing is updated in
place: the caller writes the result to a new location.

Audit columns: ``created_on`` is kept, or ``run_ts`` for a new row;
``updated_on`` becomes ``run_ts`` only when a value changed (NULL-safe
comparison), else it is kept. A rerun with the same pages changes no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions import text as tx
from citylake.operators import api as A
from citylake.operators import extract as X
from citylake.operators import pages as P
from citylake.operators import report as R
from citylake.operators.ordered import previous_values, running_max_before

ATTRIBUTE_TABS = [("scores", "Scores"), ("guide", "Digital Nomad Guide"),
                  ("cost_of_living", "Cost of Living")]
# Tabs registered in every run, even when no page has rows for them.
ALWAYS_REGISTERED_TABS = ["Scores", "Digital Nomad Guide", "Cost of Living", "Weather"]


def _seq(*extra: str) -> Column:
    return F.struct("fetched_at", "url", *extra)


def loaded_pages(parsed: DataFrame) -> DataFrame:
    """Pages that load, with the name keys of their city (h1) and country (h2)."""
    return (P.loaded(parsed)
            .withColumn("city_key", tx.name_key("city"))
            .withColumn("country_key", tx.name_key("country")))


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def changed(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any (new, old) pair differs, NULL equal to NULL."""
    cond = F.lit(False)
    for new, old in pairs:
        cond = cond | ~new.eqNullSafe(old)
    return cond


# When the first and the winning page of a key were merged; only rows gathered over several
# runs have these columns. Without them, the time of the run counts for all.
TIMES = ("seen_on", "brought_on")


def times_of(df: DataFrame) -> list[str]:
    return [c for c in TIMES if c in df.columns]


def audit(created_old: Column, updated_old: Column, is_new: Column, is_changed: Column,
          run_ts, times: list[str] | None = None) -> tuple[Column, Column]:
    seen, brought = (F.col(c) for c in times) if times else [_ts(run_ts)] * 2
    created = F.when(is_new, seen).otherwise(created_old)
    updated = F.when(~is_new & is_changed, brought).otherwise(updated_old)
    return created.alias("created_on"), updated.alias("updated_on")


def upsert_by_key(current: DataFrame, incoming: DataFrame, keys: list[str], values: list[str],
                  run_ts, seq: str = "last_seq") -> DataFrame:
    """Type-1 upsert of one row per key.

    ``incoming`` holds one row per key with the new ``values`` and the ``seq``
    of the page they come from; ``current`` holds the table (with its audit
    columns and ``seq``). A key present in ``incoming`` takes all its values,
    NULLs included, unless the current row comes from a later page; other keys
    keep theirs. New keys are inserted. Audit columns follow :func:`audit`.
    """
    times = times_of(incoming)
    inc = incoming.select(*keys, *[F.col(v).alias(f"i_{v}") for v in values],
                          F.col(seq).alias("i_seq"), *times)
    st = current.withColumn("_stored", F.lit(True))
    j = st.join(inc, keys, "full")
    take = F.col("i_seq").isNotNull() & _newer(F.col("i_seq"), F.col(seq))
    is_new = F.col("_stored").isNull()
    vals = {v: F.when(take, F.col(f"i_{v}")).otherwise(F.col(v)) for v in values}
    diff = changed([(vals[v], F.col(v)) for v in values])
    created, updated = audit(F.col("created_on"), F.col("updated_on"), is_new, diff, run_ts, times)
    new_seq = F.when(take, F.col("i_seq")).otherwise(F.col(seq)).alias(seq)
    return j.select(*keys, *[vals[v].alias(v) for v in values], created, updated, new_seq)


def _newer(inc_seq: Column, cur_seq: Column) -> Column:
    """Incoming values replace current ones unless the current ones come from a
    later (or the same) page: a late page never overwrites a later fetch."""
    return cur_seq.isNull() | (inc_seq > cur_seq)


# ---- continents, currencies, countries ---------------------------------------------

def initial_continents(stored_countries: DataFrame) -> DataFrame:
    """Continents as the previous load stored them: the distinct continents of
    the stored countries, one row per name key."""
    return (stored_countries.filter(F.col("continent").isNotNull())
            .withColumn("name_key", tx.name_key("continent")).filter(_nonempty("name_key"))
            .groupBy("name_key").agg(F.min("continent").alias("name")))


def merge_continents(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """One row per continent key seen on pages or stored; name is the stored
    spelling, else the first seen in the run."""
    inc = (loaded.filter(F.col("continent").isNotNull())
           .withColumn("name_key", tx.name_key("continent")).filter(_nonempty("name_key"))
           .groupBy("name_key").agg(F.min_by("continent", _seq()).alias("inc_name")))
    st = current.select("name_key", F.col("name").alias("st_name"))
    return (st.join(inc, "name_key", "full")
            .select("name_key", F.coalesce("st_name", "inc_name").alias("name")))


def first_country_pages(loaded: DataFrame) -> DataFrame:
    """Per country key: its first page in the run (name, continent, seq)."""
    times = times_of(loaded)
    first = F.min_by(F.struct("country", "continent", "fetched_at", "url", *times), _seq())
    return (loaded.filter(_nonempty("country_key")).groupBy("country_key").agg(first.alias("f"))
            .select(F.col("country_key").alias("name_key"), F.col("f.country").alias("country"),
                    F.col("f.continent").alias("continent"),
                    F.struct("f.fetched_at", "f.url").alias("first_seq"), *[f"f.{c}" for c in times]))


def initial_currencies(stored_countries: DataFrame) -> DataFrame:
    """Currencies as stored: one row per code of the stored countries; when
    countries sharing a code carry different labels, the most recently changed
    country's label is taken."""
    return (stored_countries.filter(F.col("currency_code").isNotNull())
            .groupBy(F.col("currency_code").alias("code"))
            .agg(F.max_by("currency_name", F.struct(F.coalesce("updated_on", "created_on"), "id"))
                 .alias("name")))


def merge_currencies(loaded: DataFrame, country_lookup: DataFrame, current: DataFrame) -> DataFrame:
    """One row per currency code. A code offered in the run takes the label of
    the country whose first page comes latest; other stored codes stay."""
    seen = first_country_pages(loaded)
    lk = A.country_columns(country_lookup).filter(F.col("currency_code").isNotNull())
    offers = (seen.join(lk, seen["country"] == lk["lk_country"], "inner")
              .select(F.col("currency_code").alias("code"),
                      tx.currency_label("currency_name", "country").alias("label"), "first_seq"))
    offered = (offers.groupBy("code").agg(F.max_by("label", "first_seq").alias("inc_name"))
               .withColumn("offered", F.lit(True)))
    stored = current.select("code", F.col("name").alias("st_name"))
    name = F.when(F.col("offered").isNotNull(), F.col("inc_name")).otherwise(F.col("st_name"))
    return stored.join(offered, "code", "full").select("code", name.alias("name"))


COUNTRY_VALUES = ["name", "continent", "iso2", "iso3", "iso_numeric", "population",
                  "currency_code", "fips_code", "phone_prefix"]
COUNTRY_API = ["iso2", "iso3", "iso_numeric", "population", "fips_code", "phone_prefix"]


def initial_countries(stored_countries: DataFrame) -> DataFrame:
    """Stored countries keyed by name key (one row per key, lowest id first)."""
    best = F.min_by(F.struct(*[F.col(c) for c in COUNTRY_VALUES + ["created_on", "updated_on"]]),
                    F.col("id"))
    return (stored_countries.withColumn("name_key", tx.name_key("name")).filter(_nonempty("name_key"))
            .groupBy("name_key").agg(best.alias("s")).select("name_key", "s.*"))


def merge_countries(loaded: DataFrame, country_lookup: DataFrame, current: DataFrame,
                    run_ts) -> DataFrame:
    """Countries after the run: the first page of each country wins name and
    continent, the API record of that exact name its codes; a lookup miss keeps
    stored codes but clears the currency."""
    seen = first_country_pages(loaded)
    lk = A.country_columns(country_lookup)
    inc = (seen.join(lk, seen["country"] == lk["lk_country"], "left")
           .select("name_key", F.col("country").alias("i_name"), F.col("continent").alias("i_continent"),
                   F.col("lk_country").isNotNull().alias("matched"),
                   *[F.col(c).alias(f"i_{c}") for c in COUNTRY_API + ["currency_code"]],
                   F.lit(True).alias("seen"), *times_of(seen)))
    st = current.withColumn("stored", F.lit(True))
    j = st.join(inc, "name_key", "full")
    seen_c = F.coalesce(F.col("seen"), F.lit(False))
    is_new = F.col("stored").isNull()
    matched = seen_c & F.col("matched")
    vals = {
        "name": F.when(seen_c, F.col("i_name")).otherwise(F.col("name")),
        "continent": F.when(seen_c, F.col("i_continent")).otherwise(F.col("continent")),
        "currency_code": F.when(seen_c, F.when(F.col("matched"), F.col("i_currency_code")))
        .otherwise(F.col("currency_code")),
    }
    for c in COUNTRY_API:
        vals[c] = F.when(matched, F.col(f"i_{c}")).otherwise(F.col(c))
    diff = changed([(vals[c], F.col(c)) for c in COUNTRY_VALUES])
    created, updated = audit(F.col("created_on"), F.col("updated_on"), is_new, diff, run_ts, times_of(seen))
    return j.select("name_key", *[vals[c].alias(c) for c in COUNTRY_VALUES], created, updated)


# ---- cities --------------------------------------------------------------------------

CITY_VALUES = ["name", "city_rank", "country", "iata_code", "latitude", "longitude", "timezone",
               "gmt", "geoname_id"]
CITY_API = ["iata_code", "latitude", "longitude", "timezone", "gmt", "geoname_id"]


def last_city_pages(loaded: DataFrame) -> DataFrame:
    """Per city key: name, rank and country of its last page in the run, and
    that page's seq."""
    times = times_of(loaded)
    last = F.max_by(F.struct("city", "rank", "country", "fetched_at", "url", *times), _seq())
    return (loaded.filter(_nonempty("city_key")).groupBy("city_key").agg(last.alias("l"))
            .select(F.col("city_key").alias("name_key"), "l.city", "l.rank", "l.country",
                    F.struct("l.fetched_at", "l.url").alias("seq"), *[f"l.{c}" for c in times]))


SEQ_TYPE = "struct<fetched_at:timestamp_ntz,url:string>"


def initial_cities(stored_cities: DataFrame, stored_countries: DataFrame) -> DataFrame:
    """Stored cities keyed by name key, with their country's name. ``last_seq``
    (the page that last set the values) is unknown for stored rows."""
    countries = stored_countries.select(F.col("id").alias("id_country"), F.col("name").alias("country"))
    c = stored_cities.join(countries, "id_country", "left")
    best = F.min_by(F.struct(*[F.col(x) for x in CITY_VALUES + ["created_on", "updated_on"]]),
                    F.col("id"))
    return (c.withColumn("name_key", tx.name_key("name")).filter(_nonempty("name_key"))
            .groupBy("name_key").agg(best.alias("s")).select("name_key", "s.*")
            .withColumn("last_seq", F.lit(None).cast(SEQ_TYPE)))


def merge_cities(loaded: DataFrame, city_lookup: DataFrame, current: DataFrame,
                 run_ts) -> DataFrame:
    """Cities after the run: the last page of each city wins name, rank and
    country; the API record of that exact name overwrites the six API columns
    (all NULL on a miss). Stored cities not seen keep their values."""
    seen = last_city_pages(loaded)
    lk = A.city_columns(city_lookup)
    inc = (seen.join(lk, seen["city"] == lk["lk_city"], "left")
           .select("name_key", F.col("city").alias("name"), F.col("rank").alias("city_rank"),
                   "country", *CITY_API, F.col("seq").alias("last_seq"), *times_of(seen)))
    return upsert_by_key(current, inc, ["name_key"], CITY_VALUES, run_ts)


def related_rows(loaded: DataFrame) -> DataFrame:
    """Every related name of every loaded page: city_key, relation, type, pos,
    name, related_key, fetched_at, url."""
    rows = loaded.select("url", "fetched_at", "city_key", F.inline(X.related_lists()))
    rows = rows.select("url", "fetched_at", "city_key", "relation", "type",
                       F.posexplode("names").alias("pos", "name"))
    return rows.withColumn("related_key", tx.name_key("name"))


def stub_cities(loaded: DataFrame, current: DataFrame, run_ts) -> DataFrame:
    """A name-only city for every related name key that is neither stored nor
    the city of a loaded page; name is its first spelling in the run."""
    rel = related_rows(loaded).filter(_nonempty("related_key"))
    first = (rel.groupBy("related_key")
             .agg(F.min_by("name", F.struct("fetched_at", "url", "type", "pos")).alias("name"))
             .withColumnRenamed("related_key", "name_key"))
    return unknown_cities(first, loaded, current).select("name_key", "name", _ts(run_ts).alias("created_on"))


def unknown_cities(names: DataFrame, loaded: DataFrame, current: DataFrame) -> DataFrame:
    """The names whose ``name_key`` is neither a current city nor that of a loaded page."""
    stored_keys = current.select("name_key")
    page_keys = loaded.select(F.col("city_key").alias("name_key"))
    # Once per key: a popular city has a page in every tenth row.
    known = stored_keys.unionByName(page_keys).distinct()
    return names.join(known, "name_key", "left_anti")


def ingest_city_table(loaded: DataFrame, city_lookup: DataFrame, current: DataFrame,
                      run_ts) -> DataFrame:
    """The cities table after a whole load: merged cities plus new stubs."""
    merged = merge_cities(loaded, city_lookup, current, run_ts)
    stubs = stub_cities(loaded, current, run_ts)
    return merged.unionByName(stubs, allowMissingColumns=True).select(*merged.columns)


# ---- attributes ----------------------------------------------------------------------

def latest_by_labels(loaded: DataFrame, tabs: list[str], labels: list[Column]) -> DataFrame:
    """Of each city's pages with the same ``labels``, the last one: its key, url, fetched_at and ``tabs``.

    A page is overwritten as a whole by a later one with the same labels, so what this leaves out
    decides no label. Pages are then unfolded into rows only once per city and set of labels.
    """
    page = F.max_by(F.struct("url", "fetched_at", *tabs), _seq())
    return (loaded.filter(_nonempty("city_key")).groupBy("city_key", *[c.alias(f"labels_{i}") for i, c in enumerate(labels)])
            .agg(page.alias("p")).select("city_key", "p.*"))


def _labels_of(tab: str) -> Column:
    return F.transform(tab, lambda r: r["label"])


def attribute_rows(loaded: DataFrame) -> DataFrame:
    """Scores, guide and cost-of-living rows of each page as one long table:
    url, fetched_at, city_key, tab, pos, label, description, value, link."""
    tabs = F.array(*[F.struct(F.lit(name).alias("tab"), F.col(col).alias("rows"))
                     for col, name in ATTRIBUTE_TABS])
    rows = loaded.select("url", "fetched_at", "city_key", F.inline(tabs))
    rows = rows.select("url", "fetched_at", "city_key", "tab", F.explode("rows").alias("r"))
    return rows.select("url", "fetched_at", "city_key", "tab", F.col("r.pos").alias("pos"),
                       F.col("r.label").alias("label"), F.col("r.description").alias("description"),
                       F.when(F.col("tab") == "Scores", F.col("r.value")).alias("value"),
                       F.when(F.col("tab") != "Scores", F.col("r.url")).alias("link"))


def keyed_attributes(loaded: DataFrame) -> DataFrame:
    """:func:`attribute_rows` with the key of each label; rows without a city or label key are left out."""
    return (attribute_rows(loaded).withColumn("label_key", tx.name_key("label"))
            .filter(_nonempty("label_key") & _nonempty("city_key")))


def unpivot_attributes(loaded: DataFrame) -> DataFrame:
    return attribute_rows(loaded).select("url", "fetched_at", "tab", "label", "description",
                                         "value", "link")


def weather_rows(loaded: DataFrame) -> DataFrame:
    """Weather cells of each page: url, fetched_at, city_key, label_pos, label,
    month_number, value, description."""
    m = loaded.select("url", "fetched_at", "city_key", F.explode("weather").alias("w"))
    cells = m.select("url", "fetched_at", "city_key", F.col("w.pos").alias("label_pos"),
                     F.col("w.label").alias("label"), F.posexplode("w.cells").alias("i", "c"))
    return cells.select("url", "fetched_at", "city_key", "label_pos", "label",
                        (F.col("i") + 1).alias("month_number"), F.col("c.value").alias("value"),
                        F.col("c.description").alias("description"))


def initial_registry(stored_attributes: DataFrame) -> DataFrame:
    """The tab and attribute registry of the previous load: (tab, label_key,
    label) from the stored attributes, the stored spelling kept."""
    return (stored_attributes.filter(F.col("tab").isNotNull() & F.col("attribute").isNotNull())
            .withColumn("label_key", tx.name_key("attribute")).filter(_nonempty("label_key"))
            .groupBy("tab", "label_key").agg(F.min("attribute").alias("label")))


def register_attributes(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Registry of (tab, label key) with the stored spelling, else the first
    spelling of the run; every registered tab without attributes keeps one row
    with NULL label."""
    inc = (first_labels(loaded).groupBy("tab", "label_key")
           .agg(F.min_by("label", _seq("pos")).alias("inc_label")))
    return add_labels(inc, current)


def label_rows(loaded: DataFrame) -> DataFrame:
    """Every attribute and weather label of each page: tab, label_key, label, fetched_at, url, pos."""
    inc_kv = attribute_rows(loaded).select("tab", "label", "fetched_at", "url", "pos")
    inc_w = weather_rows(loaded).select(F.lit("Weather").alias("tab"), "label", "fetched_at", "url",
                                        F.col("label_pos").alias("pos")).distinct()
    return inc_kv.unionByName(inc_w).withColumn("label_key", tx.name_key("label")).filter(_nonempty("label_key"))


def first_labels(loaded: DataFrame) -> DataFrame:
    """:func:`label_rows` of the first of all pages that have the same labels in the same places."""
    shown = {**{c: F.col(c) for c, _ in ATTRIBUTE_TABS}, "weather": F.filter("weather", lambda w: F.size(w["cells"]) > 0)}
    names = {**dict(ATTRIBUTE_TABS), "weather": "Weather"}
    labels = F.array(*[F.struct(F.lit(names[c]).alias("tab"), F.transform(
        rows, lambda r: F.struct(r["label"].alias("label"), r["pos"].alias("pos"))).alias("rows")) for c, rows in shown.items()])
    first = loaded.groupBy(labels.alias("labels")).agg(F.min(_seq()).alias("page"))
    rows = first.select("page.*", F.inline("labels")).select("tab", "fetched_at", "url", F.inline("rows"))
    return (rows.select("tab", "label", "fetched_at", "url", "pos")
            .withColumn("label_key", tx.name_key("label")).filter(_nonempty("label_key")))


def add_labels(inc: DataFrame, current: DataFrame) -> DataFrame:
    """The registry with the labels (tab, label_key, inc_label) that it lacks."""
    st = current.filter(F.col("label_key").isNotNull()).select(
        "tab", "label_key", F.col("label").alias("st_label"))
    attrs = (st.join(inc, ["tab", "label_key"], "full")
             .select("tab", "label_key", F.coalesce("st_label", "inc_label").alias("label")))
    spark = inc.sparkSession
    always = spark.createDataFrame([(t,) for t in ALWAYS_REGISTERED_TABS], "tab string")
    tabs = always.unionByName(current.select("tab").filter(F.col("tab").isNotNull())).distinct()
    empty_tabs = (tabs.join(attrs.select("tab"), "tab", "left_anti")
                  .select("tab", F.lit(None).cast("string").alias("label_key"),
                          F.lit(None).cast("string").alias("label")))
    return attrs.unionByName(empty_tabs)


def initial_city_attributes(stored_attributes: DataFrame, stored_cities: DataFrame) -> DataFrame:
    """Stored attributes keyed by (city key, tab, label key); rows of cities that
    are not stored cannot be keyed and are left out."""
    names = stored_cities.select(F.col("id").alias("id_city"), tx.name_key("name").alias("city_key"))
    a = stored_attributes.join(names, "id_city", "inner")
    a = a.withColumn("label_key", tx.name_key("attribute")).filter(_nonempty("label_key"))
    best = F.max_by(F.struct(F.col("attribute_value").alias("value"), "description",
                             F.col("url").alias("link"), "created_on", "updated_on"),
                    F.struct(F.coalesce("updated_on", "created_on"), "attribute"))
    return (a.groupBy("city_key", "tab", "label_key").agg(best.alias("s"))
            .select("city_key", "tab", "label_key", "s.*")
            .withColumn("last_seq", F.lit(None).cast(SEQ_TYPE)))


def merge_city_attributes(loaded: DataFrame, current: DataFrame, run_ts) -> DataFrame:
    """(city key, tab, label key) rows after the run: a key seen in the run takes
    value, description and link of its last page (NULLs included), unless the
    current row comes from a later page."""
    tabs = [c for c, _ in ATTRIBUTE_TABS]
    pages = latest_by_labels(loaded, tabs, [_labels_of(c) for c in tabs])
    inc = (keyed_attributes(pages).groupBy("city_key", "tab", "label_key")
           .agg(F.max_by(F.struct("value", "description", "link", "fetched_at", "url"),
                         _seq("pos")).alias("i"))
           .select("city_key", "tab", "label_key", "i.value", "i.description", "i.link",
                   F.struct("i.fetched_at", "i.url").alias("last_seq")))
    return upsert_by_key(current, inc, ["city_key", "tab", "label_key"],
                         ["value", "description", "link"], run_ts)


def attribute_change_log(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Every change of a (city key, tab, label key) across the run's pages, in
    page order, starting from the stored row (or nothing)."""
    per_page = (keyed_attributes(loaded)
                .groupBy("city_key", "tab", "label_key", "fetched_at", "url")
                .agg(F.max_by(F.struct("value", "description", "link"), F.col("pos")).alias("v"))
                .select("city_key", "tab", "label_key", "fetched_at", "url", "v.*"))
    keys = ["city_key", "tab", "label_key"]
    walked = previous_values(per_page, keys, ["fetched_at", "url"], ["value", "description", "link"])
    st = current.select(
        *keys, F.col("value").alias("s_value"), F.col("description").alias("s_description"),
        F.col("link").alias("s_link"), F.lit(True).alias("s_exists"))
    w = walked.join(st, keys, "left")
    has_old = F.col("has_prev") | F.coalesce(F.col("s_exists"), F.lit(False))
    old = {c: F.when(F.col("has_prev"), F.col(f"prev_{c}")).otherwise(F.col(f"s_{c}"))
           for c in ("value", "description", "link")}
    diff = ~has_old | changed([(F.col(c), old[c]) for c in old])
    return w.filter(diff).select(
        *keys, "url", "fetched_at",
        old["value"].alias("old_value"), F.col("value").alias("new_value"),
        old["description"].alias("old_description"), F.col("description").alias("new_description"),
        old["link"].alias("old_link"), F.col("link").alias("new_link"))


# ---- reviews -------------------------------------------------------------------------

def initial_reviews(stored_reviews: DataFrame, stored_cities: DataFrame) -> DataFrame:
    """Stored reviews with the name key of their city (rows without a stored
    city are dropped): city_key, description, published_date, created_on."""
    names = stored_cities.select(F.col("id").alias("id_city"), tx.name_key("name").alias("city_key"))
    return stored_reviews.join(names, "id_city", "inner").select(
        "city_key", "description", "published_date", "created_on")


def review_marks(current_reviews: DataFrame) -> DataFrame:
    """Latest stored review date per city key."""
    return current_reviews.groupBy("city_key").agg(F.max("published_date").alias("stored_mark"))


def page_reviews(loaded: DataFrame) -> DataFrame:
    """One row per loaded page: city key, url, fetched_at, its reviews with
    readable dates (``revs``) and the latest such date (``page_max``)."""
    pages = (loaded.filter(_nonempty("city_key"))
             .select("city_key", "url", "fetched_at",
                     F.transform(F.coalesce("reviews", F.array()),
                                 lambda r: F.struct(r["description"].alias("description"),
                                                    tx.review_date(r["published_date"]).alias("d")))
                     .alias("revs")))
    return pages.withColumn("page_max", F.array_max(F.transform("revs", lambda r: r["d"])))


def judged_reviews(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """Every review of the pages with whether it is appended, given each page's
    mark (url, fetched_at, mark): a readable date strictly after the mark, or
    any readable date when there is no mark."""
    rows = (pages.select("city_key", "url", "fetched_at", F.posexplode("revs").alias("pos", "r"))
            .join(marks, ["url", "fetched_at"], "left"))
    appended = F.col("r.d").isNotNull() & (F.col("mark").isNull() | (F.col("r.d") > F.col("mark")))
    return rows.select("city_key", "url", "fetched_at", "pos", F.col("r.description").alias("description"),
                       F.col("r.d").alias("published_date"), appended.alias("appended"))


def append_new_reviews(loaded: DataFrame, current_reviews: DataFrame) -> DataFrame:
    """Reviews of the run dated strictly after their city's mark: the latest
    stored date or date on an earlier page of the run (by seq). Unreadable dates
    are rejected; repeats within a page are all appended.

    The walk over each city's pages runs on slim rows (key, seq, latest date);
    only the resulting marks meet the review texts, in one join on
    (url, fetched_at), which spreads evenly even when one city is very hot.
    """
    pages = page_reviews(loaded)
    slim = pages.select("city_key", "url", "fetched_at", "page_max")
    walked = running_max_before(slim, ["city_key"], ["fetched_at", "url"], "page_max", "run_mark")
    marks = (walked.join(review_marks(current_reviews), "city_key", "left")
             .select("url", "fetched_at", F.greatest("run_mark", "stored_mark").alias("mark")))
    return (judged_reviews(pages, marks).filter(F.col("appended")).drop("appended"))


# ---- weather, photos, pros and cons, edges ----------------------------------------------

def _ts(run_ts) -> Column:
    return F.lit(run_ts).cast("timestamp_ntz")


def insert_if_absent(current: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows unchanged plus incoming rows whose key is new."""
    if current is None:
        return incoming
    new = incoming.join(current.select(*keys), keys, "left_anti")
    return current.select(*incoming.columns).unionByName(new)


def keyed_weather(loaded: DataFrame) -> DataFrame:
    """:func:`weather_rows` with the key of each label; rows without a city key are left out."""
    return (weather_rows(loaded).withColumn("label_key", F.lower(tx.strip_outer("label")))
            .filter(_nonempty("city_key")))


def merge_weather(loaded: DataFrame, run_ts, current: DataFrame | None = None) -> DataFrame:
    """(city key, label key, month) cells; the last page holding a cell wins and
    overwrites the current cell (NULLs included) unless that comes from a later
    page."""
    # The number of cells says which months a row has.
    cells = F.transform("weather", lambda w: F.size(w["cells"]))
    inc = (keyed_weather(latest_by_labels(loaded, ["weather"], [_labels_of("weather"), cells]))
           .groupBy("city_key", "label_key", "month_number")
           .agg(F.max_by(F.struct("value", "description", "fetched_at", "url"), _seq("label_pos")).alias("c"))
           .select("city_key", "label_key", "month_number", F.col("c.value").alias("value"),
                   F.col("c.description").alias("description"), _ts(run_ts).alias("created_on"),
                   F.struct("c.fetched_at", "c.url").alias("last_seq")))
    if current is None:
        return inc
    keys = ["city_key", "label_key", "month_number"]
    cur = current.select(*keys, F.col("value").alias("o_value"),
                         F.col("description").alias("o_description"),
                         F.col("created_on").alias("o_created_on"), F.col("last_seq").alias("o_seq"))
    j = cur.join(inc, keys, "full")
    take = F.col("last_seq").isNotNull() & _newer(F.col("last_seq"), F.col("o_seq"))
    return j.select(*keys,
                    F.when(take, F.col("value")).otherwise(F.col("o_value")).alias("value"),
                    F.when(take, F.col("description")).otherwise(F.col("o_description")).alias("description"),
                    F.coalesce("o_created_on", "created_on").alias("created_on"),
                    F.when(take, F.col("last_seq")).otherwise(F.col("o_seq")).alias("last_seq"))


def photo_rows(loaded: DataFrame) -> DataFrame:
    """Every photo of each page: city_key, src_key, src, fetched_at, url, pos."""
    ph = loaded.filter(_nonempty("city_key")).select(
        "city_key", "url", "fetched_at", F.posexplode("photos").alias("pos", "src"))
    return ph.withColumn("src_key", F.lower(tx.strip_outer("src")))


def merge_photos(loaded: DataFrame, run_ts, current: DataFrame | None = None) -> DataFrame:
    """One row per (city key, source key); src is the first spelling in the run;
    photos already stored are never changed."""
    inc = (photo_rows(loaded)
           .groupBy("city_key", "src_key").agg(F.min_by("src", _seq("pos")).alias("src"))
           .select("city_key", "src_key", "src", _ts(run_ts).alias("created_on")))
    return insert_if_absent(current, inc, ["city_key", "src_key"])


def pros_cons_rows(loaded: DataFrame) -> DataFrame:
    """Every pro and con of each page that has text: city_key, type, description_key, description,
    fetched_at, url, pos."""
    lists = F.array(F.struct(F.lit("P").alias("type"), F.col("pros").alias("items")),
                    F.struct(F.lit("C").alias("type"), F.col("cons").alias("items")))
    items = (loaded.filter(_nonempty("city_key"))
             .select("url", "fetched_at", "city_key", F.inline(lists))
             .select("url", "fetched_at", "city_key", "type", F.posexplode("items").alias("pos", "description")))
    return items.withColumn("description_key", tx.name_key("description")).filter(_nonempty("description_key"))


def merge_pros_cons(loaded: DataFrame, run_ts, current: DataFrame | None = None) -> DataFrame:
    """One row per (city key, type, description key); empty texts are dropped;
    stored items are never changed."""
    inc = (pros_cons_rows(loaded)
           .groupBy("city_key", "type", "description_key")
           .agg(F.min_by("description", _seq("pos")).alias("description"))
           .select("city_key", "type", "description_key", "description", _ts(run_ts).alias("created_on")))
    return insert_if_absent(current, inc, ["city_key", "type", "description_key"])


def merge_city_edges(loaded: DataFrame, run_ts, current: DataFrame | None = None) -> DataFrame:
    """Distinct directed typed edges city -> related city (0 Near, 1 Next,
    2 Similar), inserted when absent."""
    rel = related_rows(loaded).filter(_nonempty("city_key") & _nonempty("related_key"))
    inc = (rel.select("city_key", "related_key", "type").distinct()
           .select("city_key", "related_key", "type", _ts(run_ts).alias("created_on")))
    return insert_if_absent(current, inc, ["city_key", "related_key", "type"])


def merge_reviews(current: DataFrame, appended: DataFrame, run_ts) -> DataFrame:
    """The reviews table after the run: current rows plus the appended ones."""
    new = appended.select("city_key", "description", "published_date", _ts(run_ts).alias("created_on"))
    return current.select("city_key", "description", "published_date", "created_on").unionByName(new)

