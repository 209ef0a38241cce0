"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, read from ``<tables_dir>/<name>.parquet``.

    Tables with a declared schema are read with it, so a file with other types
    fails fast instead of spreading wrong types through the jobs.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def scan_pages(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Fetched city pages as ``url, status, fetched_at, html``.

    ``fmt="parquet"`` reads a Parquet table of fetches with the declared schema.
    ``fmt="html"`` reads a folder of saved HTML files (recursively); each file
    becomes one row: url = the file path, status 200, fetched_at = the file's
    modification time, html = the whole file text.
    """
    if fmt == "parquet":
        return spark.read.schema(schemas.CITY_PAGES).parquet(source)
    if fmt != "html":
        raise ValueError(f"unknown page format {fmt!r}")
    files = spark.read.option("recursiveFileLookup", "true").text(source, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("url"),
        F.lit(200).cast("int").alias("status"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("html"),
    )

