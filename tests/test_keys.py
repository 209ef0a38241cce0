"""Every job's rows are unique on its key, on the table copy with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from citylake.operators import merge as M
from citylake.plans import jobs
from conftest import data_dir, rows_of

KEYS = {
    "dedupe_pages": ["url", "fetched_at"],
    "triage_responses": ["url", "fetched_at"],
    "parse_city_pages": ["url", "fetched_at"],
    "quarantine_pages": ["url", "fetched_at"],
    "tab_errors": ["url", "fetched_at", "tab"],
    "extract_header": ["url", "fetched_at"],
    "extract_rank": ["url", "fetched_at"],
    "extract_continent": ["url", "fetched_at"],
    "extract_tabs": ["url", "fetched_at", "tab"],
    "extract_scores": ["url", "fetched_at", "label"],
    "extract_guide": ["url", "fetched_at", "label"],
    "extract_cost_of_living": ["url", "fetched_at", "label"],
    "extract_pros_cons": ["url", "fetched_at", "type", "pos"],
    "extract_reviews": ["url", "fetched_at", "pos"],
    "extract_weather": ["url", "fetched_at", "label", "month_number"],
    "extract_photos": ["url", "fetched_at", "pos"],
    "extract_related": ["url", "fetched_at", "relation", "pos"],
    "extract_listing": ["listing_url", "fetched_at", "pos"],
    "valid_city_links": ["listing_url", "fetched_at", "pos"],
    "first_tiles": ["listing_url", "fetched_at", "pos"],
    "discover_city_urls": ["listing_url", "fetched_at", "pos"],
    "scan_api_pages": ["resource", "page_offset", "pos"],
    "build_city_lookup": ["city_name"],
    "build_country_lookup": ["country_name"],
    "lookup_duplicates": ["resource", "name"],
    "enrich_country": ["url", "fetched_at"],
    "enrich_city": ["url", "fetched_at"],
    "unmatched_lookups": ["kind", "name"],
    "resolve_keys": ["entity", "name_key"],
    "fold_names": ["name"],
    "related_names": ["url", "fetched_at", "name"],
    "unpivot_attributes": ["url", "fetched_at", "tab", "label"],
    "merge_continents": ["name_key"],
    "merge_currencies": ["code"],
    "merge_countries": ["name_key"],
    "merge_cities": ["name_key"],
    "stub_cities": ["name_key"],
    "register_attributes": ["tab", "label_key"],
    "merge_city_attributes": ["city_key", "tab", "label_key"],
    "append_new_reviews": ["url", "fetched_at", "pos"],
    "merge_weather": ["city_key", "label_key", "month_number"],
    "merge_photos": ["city_key", "src_key"],
    "merge_pros_cons": ["city_key", "type", "description_key"],
    "merge_city_edges": ["city_key", "related_key", "type"],
    "ingest_cities": ["name_key"],
    "review_high_water": ["id_city"],
    "attribute_change_log": ["city_key", "tab", "label_key", "fetched_at", "url"],
    "namesake_cities": ["city_key", "country_key"],
    "headline_attributes": ["id_city", "attribute"],
    "filter_cities": ["id"],
    "snowflake_join": ["id_city", "attribute"],
    "pivot_scores": ["id_city"],
    "crawl_freshness": ["url"],
    "rank_history": ["city_key", "fetched_at", "url"],
    "sum_scores": ["id_city"],
    "sort_cities": ["pos"],
    "top_cities": ["pos"],
    "city_report": ["pos"],
    "export_report_json": ["pos"],
    "export_report_csv": ["pos"],
    "country_summary": ["country"],
    "city_climate_matrix": ["city_key", "month_number"],
    "city_profile_latest": ["city_key"],
    "related_city_components": ["city_key"],
    "approx_score_quantiles": ["continent"],
    "listing_backlog": ["url"],
    "review_activity_by_month": ["city_key", "month_start"],
    "cost_of_living_by_continent": ["continent", "label_key"],
    "reciprocal_links": ["city_a", "city_b"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_key_is_unique(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    keys = KEYS[name]
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    assert dup.count() == 0, dup.limit(5).collect()


def test_first_labels_decide_the_registry(spark):
    """Labels are unfolded once for all pages that show the same ones, and give the same registry as all rows."""
    loaded = jobs.loaded_pages(spark, data_dir("odd"), (*jobs.ATTRIBUTE_TABS, "Weather"))
    first, every = M.first_labels(loaded), M.label_rows(loaded)
    assert first.count() < every.count()
    spelling = F.min_by("label", F.struct("fetched_at", "url", "pos"))
    assert rows_of(first.groupBy("tab", "label_key").agg(spelling)) == rows_of(every.groupBy("tab", "label_key").agg(spelling))
