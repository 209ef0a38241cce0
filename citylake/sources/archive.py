"""A date-partitioned archive of fetched pages, so pages can be parsed again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake import schemas
from citylake.session import materialize

# Characters of html in a file; compressed, about a quarter as many bytes.
FILE_CHARS = 1 << 30
ARCHIVE = T.StructType(schemas.CITY_PAGES.fields + [T.StructField("fetch_date", T.DateType())])


def append_archive(pages: DataFrame, path: str, file_chars: int = FILE_CHARS) -> None:
    """Append pages unchanged, partitioned by ``fetch_date`` (the date of
    fetched_at). Appending the same rows again stores them twice.

    A first pass adds up each day's characters. Every day is then dealt to as many tasks as
    its volume needs, so no task writes much more than ``file_chars``, and a small day has one file.
    """
    spark = pages.sparkSession
    pages = pages.select("url", "status", "fetched_at", "html", F.to_date("fetched_at").alias("fetch_date"))
    files = materialize(pages.groupBy("fetch_date").agg(
        F.ceil(F.sum(F.coalesce(F.length("html"), F.lit(0)) + 100) / file_chars).alias("files")), "archive_days")
    total = files.agg(F.sum("files")).first()[0] or 1
    dealt = (pages.join(F.broadcast(files), pages["fetch_date"].eqNullSafe(files["fetch_date"])).drop(files["fetch_date"])
             .withColumn("file", F.expr("pmod(xxhash64(url, fetched_at, monotonically_increasing_id()), files)")))
    (dealt.repartition(max(total, spark.sparkContext.defaultParallelism), "fetch_date", "file").drop("file", "files")
     .write.mode("append").partitionBy("fetch_date").parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive with its declared schema; a fetch_date filter prunes partitions."""
    return spark.read.schema(ARCHIVE).parquet(path)
