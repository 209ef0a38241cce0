"""Physical plan shapes: where Python runs, how hot keys are split, what is pushed down."""

from __future__ import annotations

from citylake.plans import jobs
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_has_no_python_and_pushes_filters(spark):
    plan = _plan(jobs.city_report(spark, data_dir("sf0.01"), continent="Europe", n=10))
    assert "MapInArrow" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(tab), EqualTo(tab,Scores)" in plan
    assert "TakeOrderedAndProject" in plan


def test_each_page_is_parsed_by_one_python_stage(spark):
    for name in ("parse_city_pages", "extract_pros_cons", "extract_related", "unpivot_attributes"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert plan.count("MapInArrow") == 1, name


def test_page_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.extract_listing(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<url:string,fetched_at:timestamp_ntz,html:string>" in plan


def test_ordered_walks_are_split_by_time_bucket(spark):
    plan = _plan(jobs.rank_history(spark, data_dir("sf0.01")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows)


# Jobs that write or stream are left out: their work is split over several writes.
WRITERS = {"ingest_cities", "stream_ingest", "stream_new_reviews", "stream_ingest_stats", "archive_pages",
           "quarantine_pages", "discover_city_urls", "export_report_json", "export_report_csv",
           "build_city_lookup", "build_country_lookup", "validate_api_pages", "append_new_reviews"}
# Listing tiles and city pages are two different Python stages.
TWO_STAGES = {"listing_backlog"}


def test_no_job_parses_pages_twice(spark):
    import inspect

    from citylake.plans import jobs as J

    names = [n for n, f in inspect.getmembers(J, inspect.isfunction)
             if f.__module__ == J.__name__ and not n.startswith("_")
             and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
             and n not in WRITERS and n not in ("parsed_pages", "loaded_pages")]
    assert len(names) > 50
    for name in names:
        plan = _plan(getattr(J, name)(spark, data_dir("sf0.001")))
        assert plan.count("MapInArrow") <= (2 if name in TWO_STAGES else 1), name
