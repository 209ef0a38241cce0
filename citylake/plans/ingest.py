"""The whole load: fetched pages and API responses merged into the twelve tables.

One run reads the fetched pages of the run, the API responses and the current
tables (those of the previous run, or the previous load's stored_* tables),
and writes the new tables under its own run folder:

    <run_dir>/parsed          parsed pages (each page parsed once, reused below)
    <run_dir>/quarantine      failed and skipped fetches, with reason and html
    <run_dir>/stats           page counts by outcome
    <run_dir>/lookup_countries, lookup_cities   the API lookups the run matched against
    <run_dir>/continents, currencies, countries, cities, tabs, attributes,
              city_attributes, pros_and_cons, weather, reviews, photos,
              city_edges
    <run_dir>/_places         the run folder that holds each bucket of the city tables
    <run_dir>/_manifest       written last; a run without it is incomplete

After a first run, a run writes the city tables only for the buckets of its own cities
(:mod:`citylake.plans.places`); ``read_run`` puts the tables together.

Nothing is written over a table that is read, so a failed run leaves the
previous tables intact and can simply be run again into a new folder. Writing
the parsed pages first cuts the plan's lineage: a lost executor recomputes
from that table, not from the raw pages.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas
from citylake.functions import text as tx
from citylake.operators import api as A
from citylake.operators import merge as M
from citylake.operators import pages as P
from citylake.plans import places
from citylake.sources.tables import read_table

# Tables of a run, in the order they are written.
RUN_TABLES = ["continents", "currencies", "countries", "cities", "tabs", "attributes",
              "city_attributes", "pros_and_cons", "weather", "reviews", "photos", "city_edges"]
MANIFEST = "_manifest"
# Table writes of one run submitted at the same time.
PARALLEL_WRITES = 4


def initial_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame | None]:
    """The current tables of the previous load, from the stored_* tables, in
    this library's keyed form. Weather, photos, pros and cons and edges were
    not stored, so they start empty (None)."""
    countries = read_table(spark, tables_dir, "stored_countries")
    cities = read_table(spark, tables_dir, "stored_cities")
    attrs = read_table(spark, tables_dir, "stored_attributes")
    reviews = read_table(spark, tables_dir, "stored_reviews")
    return {
        "continents": M.initial_continents(countries),
        "currencies": M.initial_currencies(countries),
        "countries": M.initial_countries(countries),
        "cities": M.initial_cities(cities, countries),
        "registry": M.initial_registry(attrs),
        "city_attributes": M.initial_city_attributes(attrs, cities),
        "reviews": M.initial_reviews(reviews, cities),
        "weather": None, "photos": None, "pros_and_cons": None, "city_edges": None,
    }


def is_complete(spark: SparkSession, run_dir: str) -> bool:
    """Whether a run folder holds a finished run (its manifest was written)."""
    try:
        return not spark.read.json(f"{run_dir}/{MANIFEST}").isEmpty()
    except Exception:
        return False


def read_run(spark: SparkSession, run_dir: str) -> dict[str, DataFrame | None]:
    """The tables of a finished run as current tables for the next run."""
    if not is_complete(spark, run_dir):
        raise ValueError(f"{run_dir} is not a finished run")

    tables = written_tables(spark, run_dir)
    attrs = tables.pop("attributes")
    tabs = tables.pop("tabs").select(F.col("name").alias("tab"))
    registry = attrs.select("tab", "label_key", "label").unionByName(
        tabs.join(attrs.select("tab"), "tab", "left_anti").select(
            "tab", F.lit(None).cast("string").alias("label_key"), F.lit(None).cast("string").alias("label")))
    return {**tables, "registry": registry}


def written_tables(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The twelve tables as they are after a run."""
    held = places.read_places(spark, run_dir)
    return {name: places.read(spark, run_dir, held, name) for name in RUN_TABLES}


def report_tables(run: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cities, countries and attributes of a run as the city report reads them, with name
    keys as ids. Countries without a continent are left out."""
    cities = run["cities"].select(F.col("name_key").alias("id"), "name", "city_rank", tx.name_key("country").alias("id_country"))
    countries = run["countries"].filter("continent != ''").select(F.col("name_key").alias("id"), "name", "continent")
    attributes = run["city_attributes"].select(F.col("city_key").alias("id_city"), "tab", F.col("label_key").alias("attribute"),
                                               F.col("value").alias("attribute_value"), "description")
    return cities, countries, attributes


def run_tables(loaded: DataFrame, country_lookup: DataFrame, city_lookup: DataFrame,
               current: dict[str, DataFrame | None], run_ts) -> dict[str, DataFrame]:
    """The twelve tables after merging one run of loaded pages."""
    registry = M.register_attributes(loaded, current["registry"])
    return {
        "continents": M.merge_continents(loaded, current["continents"]),
        "currencies": M.merge_currencies(loaded, country_lookup, current["currencies"]),
        "countries": M.merge_countries(loaded, country_lookup, current["countries"], run_ts),
        "cities": M.ingest_city_table(loaded, city_lookup, current["cities"], run_ts),
        "tabs": registry.select(F.col("tab").alias("name")).distinct(),
        "attributes": registry.filter(F.col("label_key").isNotNull()),
        "city_attributes": M.merge_city_attributes(loaded, current["city_attributes"], run_ts),
        "pros_and_cons": M.merge_pros_cons(loaded, run_ts, current["pros_and_cons"]),
        "weather": M.merge_weather(loaded, run_ts, current["weather"]),
        "reviews": M.merge_reviews(current["reviews"], M.append_new_reviews(loaded, current["reviews"]), run_ts),
        "photos": M.merge_photos(loaded, run_ts, current["photos"]),
        "city_edges": M.merge_city_edges(loaded, run_ts, current["city_edges"]),
    }


def load_run(spark: SparkSession, pages: DataFrame, api_pages: DataFrame,
             current: dict[str, DataFrame | None], run_ts, run_dir: str,
             previous_run: str | None = None) -> dict[str, DataFrame]:
    """Merge one run of fetched pages into the ``current`` tables and write them under ``run_dir``.

    Where these are the tables of ``previous_run``, city tables are read and written only in the
    buckets of the pages' cities. Returns the tables after the run.
    """
    parsed_path = f"{run_dir}/parsed"
    P.parse_distinct(pages, keep_bad_html=True).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)

    quarantine = (parsed.filter(F.col("outcome").isin("failed", "skipped"))
                  .select("url", "fetched_at", "status", "reason", F.col("bad_html").alias("html")))
    # Every fetched row counts, repeats included: the number of rows of each
    # fetch (two key columns read, no html) weights its parsed outcome.
    fetch_rows = pages.groupBy("url", "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
    stats = outcome_counts(parsed.select("url", "fetched_at", "outcome").join(
        fetch_rows, ["url", "fetched_at"]))

    # The lookups are built once, kept with the run (what its pages were matched
    # against) and read back by every table that needs them.
    records = A.scan_api_pages(api_pages)
    for resource in ("countries", "cities"):
        A.build_lookup(records, resource).write.mode("errorifexists").parquet(f"{run_dir}/lookup_{resource}")
    country_lookup = spark.read.parquet(f"{run_dir}/lookup_countries")
    city_lookup = spark.read.parquet(f"{run_dir}/lookup_cities")
    loaded = M.loaded_pages(parsed.drop("bad_html"))

    held = places.read_places(spark, previous_run) if previous_run else {}
    changed = places.touched(loaded, held)
    if changed is not None:
        current = {**current, **{name: places.read(spark, previous_run, held, name, only) for name, only in changed.items()}}
    tables = run_tables(loaded, country_lookup, city_lookup, current, run_ts)
    for name, key in places.KEYS.items():
        tables[name] = tables[name].withColumn("bucket", places.bucket(key)).sortWithinPartitions("bucket", key)
    outputs = {"quarantine": quarantine, "stats": stats, **tables}
    # The tables are independent jobs over the same small inputs; submitting
    # them together keeps the cluster busy while each job's last tasks finish.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        done = [pool.submit(df.write.mode("errorifexists").parquet, f"{run_dir}/{name}")
                for name, df in outputs.items()]
        for f in done:
            f.result()
    places.write_places(spark, places.after(held, changed, run_dir), run_dir)
    manifest = spark.createDataFrame(
        [(str(run_ts), _dt.datetime.now(_dt.timezone.utc).isoformat(), ",".join(RUN_TABLES))],
        "run_ts string, finished_at string, tables string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{run_dir}/{MANIFEST}")
    return written_tables(spark, run_dir)


def outcome_counts(weighted: DataFrame) -> DataFrame:
    """total, ok, partial, skipped, failed from rows with ``outcome`` and ``rows``."""
    o, n = F.col("outcome"), F.col("rows")
    return weighted.agg(
        F.sum(n).cast("bigint").alias("total"),
        *[F.coalesce(F.sum(F.when(o == k, n)), F.lit(0)).cast("bigint").alias(k)
          for k in ("ok", "partial", "skipped", "failed")])


def create_tables(spark: SparkSession, folder: str, force: bool = False) -> str:
    """Create the twelve tables, empty, as a finished run in ``folder``; returns their folder.

    Existing tables are left as they are. To start again without them, ``force`` creates the
    empty ones in a new folder below. A first load can then start there as its previous run.
    """
    if force:
        folder = f"{folder}/{uuid.uuid4().hex}"
    for name, schema in schemas.RUN_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")
    manifest = spark.createDataFrame([("", _dt.datetime.now(_dt.timezone.utc).isoformat(),
                                       ",".join(RUN_TABLES))],
                                     "run_ts string, finished_at string, tables string")
    manifest.coalesce(1).write.mode("ignore").json(f"{folder}/{MANIFEST}")
    return folder


def ingest_cities(spark: SparkSession, tables_dir: str, run_ts, run_dir: str,
                  previous_run: str | None = None) -> DataFrame:
    """Load all of city_pages as one run into ``run_dir``; returns the cities table.

    The current tables are those of ``previous_run`` when given, else the
    stored_* tables of ``tables_dir``.
    """
    current = read_run(spark, previous_run) if previous_run else initial_tables(spark, tables_dir)
    tables = load_run(spark, read_table(spark, tables_dir, "city_pages"),
                      read_table(spark, tables_dir, "api_pages"), current, run_ts, run_dir, previous_run)
    return tables["cities"]

