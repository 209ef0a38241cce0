"""Jobs that SQL can state exactly, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from citylake.plans import jobs
from citylake.plans.sql import oracle_queries
from conftest import data_dir, duck_rows, rows_of

TABLES = ["city_pages", "listing_pages", "api_pages", "stored_countries", "stored_cities",
          "stored_attributes", "stored_reviews"]
CHECKED = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, name, folder):
    tables_dir = data_dir(folder)
    got = rows_of(getattr(jobs, name)(spark, tables_dir))
    want = duck_rows(oracle_queries()[name], tables_dir, TABLES)
    assert len(got) == len(want)
    assert got == want
