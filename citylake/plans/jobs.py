"""Jobs over a folder of tables: one function per query, ``(spark, tables_dir, ...)``.

``tables_dir`` holds the input tables as ``<name>.parquet`` (city_pages,
listing_pages, api_pages and the stored_* tables). Each job returns a lazy
DataFrame; jobs that also write (archives, exports, lookups, loads) write under
``out_dir``, by default a new folder below the session's shared folder
(``spark.checkpoint.dir``), never over a table they read.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators import analytics as AN
from citylake.operators import api as A
from citylake.operators import extract as X
from citylake.operators import listing as LI
from citylake.operators import merge as M
from citylake.operators import near_names as NN
from citylake.operators import pages as P
from citylake.operators import report as R
from citylake.operators import stored as ST
from citylake.operators import travel as TR
from citylake.operators import trends as TD
from citylake.plans import ingest as IN
from citylake.session import materialize, new_run_dir
from citylake.sources import lookups as LK
from citylake.sources.tables import read_table, scan_pages as _scan_pages


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Tabs that jobs read, by their compact menu names.
NO_TABS = ()
RELATED_TABS = ("Near", "Next", "Similar")
ATTRIBUTE_TABS = ("Scores", "DigitalNomadGuide", "CostOfLiving")


def parsed_pages(spark: SparkSession, tables_dir: str, tabs: Collection[str] | None = None) -> DataFrame:
    """Every distinct fetch of city_pages, parsed once; of its tabs only those named (default all)."""
    return P.parse_distinct(_t(spark, tables_dir, "city_pages"), tabs=tabs)


# ---- pages --------------------------------------------------------------------

def scan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched city pages with their declared schema, rows and values unchanged."""
    return _scan_pages(spark, f"{tables_dir.rstrip('/')}/city_pages.parquet", "parquet")


def dedupe_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (url, fetched_at), the best copy of a repeated fetch winning."""
    return P.dedupe_pages(_t(spark, tables_dir, "city_pages"))


def triage_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each distinct fetch to 'failed' or 'parse' by its status."""
    return P.triage_responses(_t(spark, tables_dir, "city_pages"))


def parse_city_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested city record per distinct fetch, with outcome and tab errors."""
    return X.parse_city_pages(parsed_pages(spark, tables_dir))


def quarantine_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failed and skipped fetches with the reason; their rows, html included, are
    written to a quarantine table for inspection and re-parsing."""
    parsed = P.parse_distinct(_t(spark, tables_dir, "city_pages"), keep_bad_html=True)
    out = out_dir or new_run_dir(spark, "quarantine_pages")
    (parsed.filter(F.col("outcome").isin("failed", "skipped"))
     .select("url", "fetched_at", "status", "reason", F.col("bad_html").alias("html"))
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out).select("url", "fetched_at", "status", "reason")


def tab_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable listed tabs of pages that still load."""
    return P.tab_errors(P.parse_distinct(_t(spark, tables_dir, "city_pages"), outcomes_only=True))


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of all fetched rows (repeats included) by outcome."""
    return P.ingest_stats(P.parse_pages(P.spread(_t(spark, tables_dir, "city_pages")), outcomes_only=True))


def archive_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every fetched row to an archive partitioned by fetch date and read it back."""
    from citylake.sources.archive import append_archive, read_archive

    out = out_dir or new_run_dir(spark, "archive_pages")
    append_archive(_t(spark, tables_dir, "city_pages"), out)
    return read_archive(spark, out)


# ---- extraction ---------------------------------------------------------------

def extract_header(spark, tables_dir):
    """City and country of every page with a header element."""
    return X.extract_header(parsed_pages(spark, tables_dir, NO_TABS))


def extract_rank(spark, tables_dir):
    """Rank from the (Rank #n) mark of the first Scores value."""
    return X.extract_rank(parsed_pages(spark, tables_dir, NO_TABS))


def extract_continent(spark, tables_dir):
    """Continent: first value of the Digital Nomad Guide table."""
    return X.extract_continent(parsed_pages(spark, tables_dir, NO_TABS))


def extract_tabs(spark, tables_dir):
    """Known tabs each page lists in its menu, as compact names."""
    return X.extract_tabs(parsed_pages(spark, tables_dir, NO_TABS))


def extract_scores(spark, tables_dir):
    """Score rows: label, shown text and bar fraction; last repeated label wins."""
    return X.extract_scores(parsed_pages(spark, tables_dir, ("Scores",)))


def extract_guide(spark, tables_dir):
    """Digital Nomad Guide rows: label, text and first link."""
    return X.extract_guide(parsed_pages(spark, tables_dir, ("DigitalNomadGuide",)))


def extract_cost_of_living(spark, tables_dir):
    """Cost of Living rows: label, price text and first link."""
    return X.extract_cost_of_living(parsed_pages(spark, tables_dir, ("CostOfLiving",)))


def extract_pros_cons(spark, tables_dir):
    """Pros (P) and cons (C) in page order."""
    return X.extract_pros_cons(parsed_pages(spark, tables_dir, ("ProsAndCons",)))


def extract_reviews(spark, tables_dir):
    """Reviews with their text and published date, repeats kept."""
    return X.extract_reviews(parsed_pages(spark, tables_dir, ("Reviews",)))


def extract_weather(spark, tables_dir):
    """Monthly weather cells as (label, month_number, value, description)."""
    return X.extract_weather(parsed_pages(spark, tables_dir, ("Weather",)))


def extract_photos(spark, tables_dir):
    """Photo sources in order."""
    return X.extract_photos(parsed_pages(spark, tables_dir, ("Photos",)))


def extract_related(spark, tables_dir):
    """Near, Next and Similar city names in order."""
    return X.extract_related(parsed_pages(spark, tables_dir, RELATED_TABS))


# ---- listings -----------------------------------------------------------------

def _tiles(spark, tables_dir):
    return LI.extract_listing(_t(spark, tables_dir, "listing_pages"))


def extract_listing(spark, tables_dir):
    """All city tiles of each listing fetch, in document order."""
    return _tiles(spark, tables_dir).drop("has_link")


def valid_city_links(spark, tables_dir):
    """Tiles with a link and a slug without a template placeholder."""
    return LI.valid_city_links(_tiles(spark, tables_dir)).drop("has_link")


def first_tiles(spark, tables_dir, n: int = 10):
    """The first n tiles of each listing fetch, before any filtering."""
    return LI.first_tiles(_tiles(spark, tables_dir), n).drop("has_link")


def discover_city_urls(spark, tables_dir, base: str = LI.DEFAULT_BASE, n: int | None = None,
                       out_dir: str | None = None):
    """Detail-page URLs to crawl; the list is also written for the crawler."""
    urls = LI.discover_city_urls(_tiles(spark, tables_dir), base, n)
    out = out_dir or new_run_dir(spark, "discover_city_urls")
    urls.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---- API ------------------------------------------------------------------------

def _records(spark, tables_dir):
    return A.scan_api_pages(_t(spark, tables_dir, "api_pages"))


def scan_api_pages(spark, tables_dir):
    """One row per API record with its page offset and position."""
    return _records(spark, tables_dir)


def build_city_lookup(spark, tables_dir, path: str | None = None):
    """City lookup by exact name, last record wins; saved as one JSON object and
    reused from there when a saved non-empty lookup exists."""
    path = path or new_run_dir(spark, "city_lookup")
    return LK.lookup_snapshot(spark, path, "cities", lambda: _records(spark, tables_dir))


def build_country_lookup(spark, tables_dir, path: str | None = None):
    """Country lookup by exact name, last record wins; saved and reused as for cities."""
    path = path or new_run_dir(spark, "country_lookup")
    return LK.lookup_snapshot(spark, path, "countries", lambda: _records(spark, tables_dir))


def lookup_duplicates(spark, tables_dir):
    """API names served in more than one record."""
    return A.lookup_duplicates(_records(spark, tables_dir))


def validate_api_pages(spark, tables_dir, out_dir: str | None = None):
    """Shape check of every stored API response; invalid ones are quarantined."""
    api = _t(spark, tables_dir, "api_pages")
    checked = A.validate_api_pages(api, keep_body=True)
    out = out_dir or new_run_dir(spark, "api_quarantine")
    (checked.filter(~F.col("valid")).select("resource", "fetched_at", "body", "problem")
     .write.mode("errorifexists").parquet(out))
    return checked.drop("body")


# ---- report -----------------------------------------------------------------------

def _stored(spark, tables_dir):
    return (_t(spark, tables_dir, "stored_cities"), _t(spark, tables_dir, "stored_countries"),
            _t(spark, tables_dir, "stored_attributes"))


def headline_attributes(spark, tables_dir):
    """Stored Scores attributes that the report shows."""
    return R.headline_attributes(_t(spark, tables_dir, "stored_attributes"))


def filter_cities(spark, tables_dir, country: str | None = None, continent: str | None = None,
                  rank_from: int | None = None, rank_to: int | None = None):
    """Stored cities with a stored country, filtered by country, continent and rank."""
    cities, countries, _ = _stored(spark, tables_dir)
    return R.filter_cities(cities, countries, country, continent, rank_from, rank_to)


def snowflake_join(spark, tables_dir):
    """Cities with country, continent and headline attributes."""
    return R.snowflake_join(*_stored(spark, tables_dir))


def pivot_scores(spark, tables_dir):
    """Per city, the five headline score texts and the two numeric sort keys."""
    return R.pivot_scores(R.snowflake_join(*_stored(spark, tables_dir)))


def sum_scores(spark, tables_dir):
    """Per city, summed Overall Score and Fun bar fractions."""
    return R.sum_scores(_t(spark, tables_dir, "stored_attributes"))


def sort_cities(spark, tables_dir, sorted_by: str = "rank", order: str = "asc"):
    """Pivoted report rows in one of nine orders, numbered from 1."""
    pivoted = R.pivot_scores(R.snowflake_join(*_stored(spark, tables_dir)))
    return R.sort_cities(pivoted, sorted_by, order).select(
        "pos", "id_city", "rank", "city", "country", "continent", "overall_score", "cost",
        "internet", "fun", "safety")


def top_cities(spark, tables_dir, sorted_by: str = "rank", order: str = "asc", n: int = 10):
    """The first n rows of the sorted report."""
    pivoted = R.pivot_scores(R.snowflake_join(*_stored(spark, tables_dir)))
    return R.top_cities(pivoted, sorted_by, order, n).select("pos", "id_city", "rank", "city")


def city_report(spark, tables_dir, country: str | None = None, continent: str | None = None,
                rank_from: int | None = None, rank_to: int | None = None,
                sorted_by: str = "rank", order: str = "asc", n: int = 0):
    """The ranked city report (the flagship query)."""
    return R.city_report(*_stored(spark, tables_dir), country=country, continent=continent,
                         rank_from=rank_from, rank_to=rank_to, sorted_by=sorted_by, order=order, n=n)


def top_european_cities(spark, tables_dir):
    """The ten best-ranked cities of Europe."""
    return city_report(spark, tables_dir, continent="Europe", n=10)


def export_report_json(spark, tables_dir, out_dir: str | None = None, **report_args):
    """Write the report as JSON Lines and return (pos, line)."""
    lines = R.report_json_lines(city_report(spark, tables_dir, **report_args))
    R.write_lines(lines, out_dir or new_run_dir(spark, "report_json"))
    return lines


def export_report_csv(spark, tables_dir, out_dir: str | None = None, **report_args):
    """Write the report as CSV with a header and return (pos, line)."""
    lines = R.report_csv_lines(city_report(spark, tables_dir, **report_args))
    R.write_lines(lines, out_dir or new_run_dir(spark, "report_csv"))
    return lines


# ---- loads and merges -----------------------------------------------------------

# Run timestamp used when none is given: the end of the fetch window, so a run
# repeated with the same inputs gives the same rows.
DEFAULT_RUN_TS = "2026-07-01 00:00:00"


def loaded_pages(spark: SparkSession, tables_dir: str, tabs: Collection[str] | None = None) -> DataFrame:
    """Pages that load, with city and country keys, parsed once and written to
    the shared folder, so jobs that read them in several branches never parse
    twice, read only the columns they use and never recompute from raw pages
    after a lost executor."""
    return materialize(M.loaded_pages(parsed_pages(spark, tables_dir, tabs)), "loaded_pages")


def _lookups(spark, tables_dir):
    records = _records(spark, tables_dir)
    return A.build_lookup(records, "countries"), A.build_lookup(records, "cities")


def fold_names(spark, tables_dir):
    """Every name spelling seen on pages or stored, with its comparison key."""
    parsed = materialize(parsed_pages(spark, tables_dir, RELATED_TABS), "parsed_pages")
    return AN.fold_names(parsed, _t(spark, tables_dir, "stored_cities"),
                         _t(spark, tables_dir, "stored_countries"))


def resolve_keys(spark, tables_dir):
    """A stable 64-bit id per (entity, name key) of cities and countries."""
    return AN.resolve_keys(loaded_pages(spark, tables_dir, RELATED_TABS), _t(spark, tables_dir, "stored_cities"),
                           _t(spark, tables_dir, "stored_countries"))


def related_names(spark, tables_dir):
    """Distinct related names of each loaded page."""
    return AN.related_names(M.loaded_pages(parsed_pages(spark, tables_dir, RELATED_TABS)))


def unpivot_attributes(spark, tables_dir):
    """Scores, guide and cost-of-living rows of loaded pages as one long table."""
    return M.unpivot_attributes(M.loaded_pages(parsed_pages(spark, tables_dir, ATTRIBUTE_TABS)))


def enrich_country(spark, tables_dir):
    """Country codes, population and currency for each loaded page."""
    countries, _ = _lookups(spark, tables_dir)
    return A.enrich_country(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), countries)


def enrich_city(spark, tables_dir):
    """Airport code, coordinates, time zone and offset for each loaded page."""
    _, cities = _lookups(spark, tables_dir)
    return A.enrich_city(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), cities)


def unmatched_lookups(spark, tables_dir):
    """Page city and country names the API lookups do not know."""
    countries, cities = _lookups(spark, tables_dir)
    return A.unmatched_lookups(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), countries, cities)


def suggest_api_matches(spark, tables_dir, max_distance: int = 2):
    """The closest API names for the page names that the lookups do not know."""
    countries, cities = _lookups(spark, tables_dir)
    loaded = loaded_pages(spark, tables_dir, NO_TABS)
    missed = materialize(A.unmatched_lookups(loaded, countries, cities).filter("name != '-'"), "unmatched_names")
    known = (cities.select(F.lit("city").alias("kind"), F.col("city_name").alias("name"))
             .unionByName(countries.select(F.lit("country").alias("kind"), F.col("country_name").alias("name"))))
    return NN.closest_names(missed, known, max_distance)


def merge_continents(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Continents after merging the run."""
    cur = M.initial_continents(_t(spark, tables_dir, "stored_countries"))
    return M.merge_continents(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), cur)


def merge_currencies(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Currencies after merging the run."""
    countries, _ = _lookups(spark, tables_dir)
    cur = M.initial_currencies(_t(spark, tables_dir, "stored_countries"))
    return M.merge_currencies(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), countries, cur)


def merge_countries(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Countries after merging the run; the first sighting wins."""
    countries, _ = _lookups(spark, tables_dir)
    cur = M.initial_countries(_t(spark, tables_dir, "stored_countries"))
    return M.merge_countries(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), countries, cur, run_ts)


CITY_COLUMNS = ["name_key", "name", "city_rank", "country", "iata_code", "latitude", "longitude",
                "timezone", "gmt", "geoname_id", "created_on", "updated_on"]


def merge_cities(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Cities after merging the run (stubs for related names not added)."""
    _, cities = _lookups(spark, tables_dir)
    cur = M.initial_cities(_t(spark, tables_dir, "stored_cities"), _t(spark, tables_dir, "stored_countries"))
    return M.merge_cities(M.loaded_pages(parsed_pages(spark, tables_dir, NO_TABS)), cities, cur, run_ts) \
        .select(*CITY_COLUMNS)


def stub_cities(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Name-only cities for related names that are not cities yet."""
    cur = M.initial_cities(_t(spark, tables_dir, "stored_cities"), _t(spark, tables_dir, "stored_countries"))
    return M.stub_cities(loaded_pages(spark, tables_dir, RELATED_TABS), cur, run_ts)


def register_attributes(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """The tab and attribute registry after the run."""
    cur = M.initial_registry(_t(spark, tables_dir, "stored_attributes"))
    return M.register_attributes(loaded_pages(spark, tables_dir, (*ATTRIBUTE_TABS, "Weather")), cur)


def merge_city_attributes(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """City attributes after the run; the latest page overwrites."""
    cur = M.initial_city_attributes(_t(spark, tables_dir, "stored_attributes"),
                                    _t(spark, tables_dir, "stored_cities"))
    return M.merge_city_attributes(M.loaded_pages(parsed_pages(spark, tables_dir, ATTRIBUTE_TABS)), cur, run_ts) \
        .drop("last_seq")


def attribute_change_log(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Every change of a city attribute across the run's pages."""
    cur = M.initial_city_attributes(_t(spark, tables_dir, "stored_attributes"),
                                    _t(spark, tables_dir, "stored_cities"))
    return M.attribute_change_log(loaded_pages(spark, tables_dir, ATTRIBUTE_TABS), cur)


def _current_reviews(spark, tables_dir):
    return M.initial_reviews(_t(spark, tables_dir, "stored_reviews"), _t(spark, tables_dir, "stored_cities"))


def append_new_reviews(spark, tables_dir, run_ts=DEFAULT_RUN_TS, out_dir: str | None = None):
    """Reviews newer than everything stored for their city; appended to a copy
    of the stored reviews written under ``out_dir``."""
    appended = M.append_new_reviews(loaded_pages(spark, tables_dir, ("Reviews",)), _current_reviews(spark, tables_dir))
    out = out_dir or new_run_dir(spark, "reviews")
    appended.write.mode("errorifexists").parquet(f"{out}/appended")
    appended = spark.read.parquet(f"{out}/appended")
    M.merge_reviews(_current_reviews(spark, tables_dir), appended, run_ts) \
        .write.mode("errorifexists").parquet(f"{out}/reviews")
    return appended


def merge_weather(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Monthly weather cells after the run; the latest page wins."""
    return M.merge_weather(M.loaded_pages(parsed_pages(spark, tables_dir, ("Weather",))), run_ts).drop("last_seq")


def merge_photos(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Photos per city, inserted when new."""
    return M.merge_photos(M.loaded_pages(parsed_pages(spark, tables_dir, ("Photos",))), run_ts)


def merge_pros_cons(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Pros and cons per city, inserted when new."""
    return M.merge_pros_cons(M.loaded_pages(parsed_pages(spark, tables_dir, ("ProsAndCons",))), run_ts)


def merge_city_edges(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Typed related-city edges, inserted when new."""
    return M.merge_city_edges(M.loaded_pages(parsed_pages(spark, tables_dir, RELATED_TABS)), run_ts)


def ingest_cities(spark, tables_dir, run_ts=DEFAULT_RUN_TS, run_dir: str | None = None,
                  previous_run: str | None = None):
    """The whole load into a new run folder; returns its cities table."""
    run_dir = run_dir or new_run_dir(spark, "ingest")
    return IN.ingest_cities(spark, tables_dir, run_ts, run_dir, previous_run).select(*CITY_COLUMNS)


def load_and_report(spark, tables_dir, run_ts=DEFAULT_RUN_TS, run_dir: str | None = None,
                    previous_run: str | None = None, **report_args):
    """Load every fetched page, then rank the cities from the tables just loaded; takes
    the filters and sort orders of ``city_report``."""
    run_dir = run_dir or new_run_dir(spark, "load_and_report")
    IN.ingest_cities(spark, tables_dir, run_ts, run_dir, previous_run)
    return R.city_report(*IN.report_tables(IN.read_run(spark, run_dir)), **report_args)


def check_loaded_tables(spark, tables_dir, run_ts=DEFAULT_RUN_TS, run_dir: str | None = None, previous_run: str | None = None):
    """Load every fetched page, then check the twelve tables: unique values, references, types and lengths."""
    run_dir = run_dir or new_run_dir(spark, "check_loaded_tables")
    IN.ingest_cities(spark, tables_dir, run_ts, run_dir, previous_run)
    return ST.check_loaded_tables(IN.written_tables(spark, run_dir))


REPORT_VALUES = ("rank", "country", "continent", "overall_score", "cost", "internet", "fun", "safety")


def report_changes(spark, tables_dir, run_ts=DEFAULT_RUN_TS, run_dir: str | None = None):
    """What loading every fetched page changes in the city report: cities added, removed or changed."""
    old, new = city_report(spark, tables_dir), load_and_report(spark, tables_dir, run_ts, run_dir)
    return R.compare_reports(old, new, REPORT_VALUES)


# ---- stored-table reports and checks -----------------------------------------------

def check_constraints(spark, tables_dir):
    """Stored rows that break unique keys, foreign keys or column lengths."""
    return ST.check_constraints(_t(spark, tables_dir, "stored_cities"), _t(spark, tables_dir, "stored_countries"),
                                _t(spark, tables_dir, "stored_attributes"), _t(spark, tables_dir, "stored_reviews"))


def review_high_water(spark, tables_dir):
    """Latest stored review date per city."""
    return ST.review_high_water(_t(spark, tables_dir, "stored_reviews"), _t(spark, tables_dir, "stored_cities"))


def country_summary(spark, tables_dir):
    """Per country: cities, ranked cities, best rank and mean overall score."""
    return ST.country_summary(*_stored(spark, tables_dir))


def approx_score_quantiles(spark, tables_dir):
    """Approximate overall-score quartiles per continent."""
    return ST.approx_score_quantiles(*_stored(spark, tables_dir))


# ---- page analytics ------------------------------------------------------------------

def namesake_cities(spark, tables_dir):
    """City keys seen with more than one country."""
    return AN.namesake_cities(loaded_pages(spark, tables_dir, NO_TABS))


def crawl_freshness(spark, tables_dir):
    """Per url: last fetch, last loaded fetch and failures since."""
    parsed = materialize(parsed_pages(spark, tables_dir, NO_TABS).select("url", "fetched_at", "outcome"), "fetches")
    return AN.crawl_freshness(parsed)


def rank_history(spark, tables_dir):
    """Each change of a city's rank across its loaded pages."""
    return AN.rank_history(loaded_pages(spark, tables_dir, NO_TABS), _t(spark, tables_dir, "stored_cities"))


def city_profile_latest(spark, tables_dir):
    """The latest loaded page of every city, with item counts."""
    return AN.city_profile_latest(M.loaded_pages(parsed_pages(spark, tables_dir, ("Scores", "Reviews", "Photos", *RELATED_TABS))))


def city_climate_matrix(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Per city and month, the latest value of each known weather measure."""
    cells = M.merge_weather(M.loaded_pages(parsed_pages(spark, tables_dir, ("Weather",))), run_ts)
    return AN.city_climate_matrix(cells)


def related_city_components(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Clusters of cities connected by related-city links."""
    edges = M.merge_city_edges(M.loaded_pages(parsed_pages(spark, tables_dir, RELATED_TABS)), run_ts)
    return AN.related_city_components(edges)


def listing_backlog(spark, tables_dir, base: str = LI.DEFAULT_BASE):
    """Candidate detail URLs that never produced a loaded page."""
    urls = LI.discover_city_urls(_tiles(spark, tables_dir), base, None)
    parsed = parsed_pages(spark, tables_dir, NO_TABS).select("url", "outcome")
    return AN.listing_backlog(urls, parsed)


def review_activity_by_month(spark, tables_dir):
    """Reviews per city and month over stored and newly appended reviews."""
    appended = M.append_new_reviews(loaded_pages(spark, tables_dir, ("Reviews",)), _current_reviews(spark, tables_dir))
    return AN.review_activity_by_month(_t(spark, tables_dir, "stored_reviews"),
                                       _t(spark, tables_dir, "stored_cities"), appended)


# ---- streams ---------------------------------------------------------------------------

def _arriving(tables_dir: str) -> str:
    """The fetched pages of a table folder as a stream reads them: files, or folders of part files."""
    return f"{tables_dir.rstrip('/')}/city_pages*.parquet"


def _stream_dirs(spark, name):
    base = new_run_dir(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def stream_ingest(spark, tables_dir, run_ts=DEFAULT_RUN_TS, max_files_per_trigger: int | None = None,
                  state_dir: str | None = None, checkpoint_dir: str | None = None):
    """Merge city_pages as a stream, batch by batch; the final cities table."""
    from citylake.streaming import ingest as SI

    if state_dir is None or checkpoint_dir is None:
        state_dir, checkpoint_dir = _stream_dirs(spark, "stream_ingest")
    SI.stream_ingest(spark, _arriving(tables_dir), tables_dir, state_dir, checkpoint_dir, run_ts,
                     max_files_per_trigger).awaitTermination()
    return SI.stream_cities(spark, state_dir, tables_dir).select(*CITY_COLUMNS)


def stream_late_rows(spark, tables_dir, run_ts=DEFAULT_RUN_TS, deliveries: int = 3,
                     state_dir: str | None = None, checkpoint_dir: str | None = None):
    """Merge arriving pages in the order they arrive, in several deliveries with a restart of the
    stream between them; what became of each city, its late pages and its new reviews."""
    from citylake.streaming import ingest as SI

    if state_dir is None or checkpoint_dir is None:
        state_dir, checkpoint_dir = _stream_dirs(spark, "stream_late_rows")
    arriving = _t(spark, tables_dir, "arriving_pages")
    source = new_run_dir(spark, "arrived")
    at = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    cuts = arriving.select(at.alias("at")).approxQuantile("at", [k / deliveries for k in range(1, deliveries)], 0.01)
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = arriving.filter((F.lit(low is None) | (at > F.lit(low))) & (F.lit(high is None) | (at <= F.lit(high))))
        part.select("url", "status", "fetched_at", "html").write.mode("append").parquet(source)
        SI.stream_ingest(spark, source, tables_dir, state_dir, checkpoint_dir, run_ts).awaitTermination()
    return SI.arrivals_by_city(spark, state_dir, tables_dir, arriving)


def stream_new_reviews(spark, tables_dir, max_files_per_trigger: int | None = None,
                       state_dir: str | None = None, checkpoint_dir: str | None = None):
    """Newly published reviews appended as pages stream in."""
    from citylake.streaming import ingest as SI

    if state_dir is None or checkpoint_dir is None:
        state_dir, checkpoint_dir = _stream_dirs(spark, "stream_new_reviews")
    SI.stream_new_reviews(spark, _arriving(tables_dir), tables_dir, state_dir, checkpoint_dir,
                          max_files_per_trigger).awaitTermination()
    return SI.appended_reviews(spark, state_dir)


def stream_ingest_stats(spark, tables_dir, max_files_per_trigger: int | None = None,
                        state_dir: str | None = None, checkpoint_dir: str | None = None):
    """Running page counts per fetch date and outcome, kept by a stream."""
    from citylake.streaming import ingest as SI

    if state_dir is None or checkpoint_dir is None:
        state_dir, checkpoint_dir = _stream_dirs(spark, "stream_ingest_stats")
    SI.stream_outcome_counts(spark, _arriving(tables_dir), state_dir, checkpoint_dir,
                             max_files_per_trigger).awaitTermination()
    return SI.outcome_counts(spark, state_dir)


# ---- further analytics -------------------------------------------------------------------

def cost_of_living_by_continent(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Per continent and cost item: cities with a price and median, min and max."""
    loaded = loaded_pages(spark, tables_dir, ATTRIBUTE_TABS)
    current = M.initial_city_attributes(_t(spark, tables_dir, "stored_attributes"),
                                        _t(spark, tables_dir, "stored_cities"))
    attrs = M.merge_city_attributes(loaded, current, run_ts)
    return AN.cost_of_living_by_continent(attrs, AN.city_profile_latest(loaded))


def reciprocal_links(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """Pairs of cities that list each other as related."""
    edges = M.merge_city_edges(loaded_pages(spark, tables_dir, RELATED_TABS), run_ts)
    return AN.reciprocal_links(edges)


def where_to_go_by_month(spark, tables_dir, lowest: float = 18, highest: float = 28, n: int = 10, run_ts=DEFAULT_RUN_TS):
    """For each month, the best-ranked cities with a pleasant felt temperature."""
    loaded = loaded_pages(spark, tables_dir, ("Scores", "Weather"))
    return TR.where_to_go_by_month(loaded, M.merge_weather(loaded, run_ts), lowest, highest, n)


def nearest_cities(spark, tables_dir, n: int = 10):
    """The nearest other cities of each stored city on the globe."""
    return TR.nearest_cities(_t(spark, tables_dir, "stored_cities"), n)


def city_hubs(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """How central each city is in the network of related cities."""
    loaded = loaded_pages(spark, tables_dir, RELATED_TABS)
    return TR.city_hubs(M.merge_city_edges(loaded, run_ts), loaded.select("city_key"))


def cheaper_similar_cities(spark, tables_dir, run_ts=DEFAULT_RUN_TS, run_dir: str | None = None, previous_run: str | None = None):
    """Load every fetched page, then find for each city the similar ones that cost less."""
    run_dir = run_dir or new_run_dir(spark, "cheaper_similar_cities")
    report = load_and_report(spark, tables_dir, run_ts, run_dir, previous_run)
    return TR.cheaper_similar_cities(report, IN.read_run(spark, run_dir)["city_edges"])


def layout_drift(spark, tables_dir):
    """Per week, the share of loaded pages that show each label."""
    return TD.layout_drift(M.loaded_pages(parsed_pages(spark, tables_dir, (*ATTRIBUTE_TABS, "Weather"))))


def review_keywords(spark, tables_dir, n: int = 10):
    """The words most typical of each city's reviews, stored and newly appended ones."""
    current = _current_reviews(spark, tables_dir)
    appended = M.append_new_reviews(loaded_pages(spark, tables_dir, ("Reviews",)), current)
    return TD.review_keywords(current.select("city_key", "description").unionByName(appended.select("city_key", "description")), n)


def dashboard_trends(spark, tables_dir, run_ts=DEFAULT_RUN_TS):
    """The city report as it stood at each month's end, summed up by continent."""
    countries, cities = (materialize(lookup, "lookup") for lookup in _lookups(spark, tables_dir))
    return TD.dashboard_trends(loaded_pages(spark, tables_dir, ("Scores",)), countries, cities, IN.initial_tables(spark, tables_dir), run_ts)
