"""Small table folders built by the tests. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from citylake import schemas


def write_tables(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table (rows in its declared column order) as <name>.parquet;
    tables not given are written empty."""
    folder = folder or tempfile.mkdtemp(prefix="citylake-tables-")
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def api_page(resource: str, offset: int, records: list[dict], total: int | None = None) -> str:
    return json.dumps({"pagination": {"offset": offset, "count": len(records),
                                      "total": total or len(records)}, "data": records})
