"""Relational copies of the tables over JDBC.

Writes go through Spark's partitioned JDBC writer (one connection per task, rows
batched per statement); reads can be split on a numeric column into parallel
range queries, so neither direction passes the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                 mode: str = "overwrite", batch_size: int = 10000) -> None:
    """Write each DataFrame to the table of its name. Structs (such as
    ``last_seq``) are not relational and are left out."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    for name, df in tables.items():
        flat = [f.name for f in df.schema.fields if f.dataType.typeName() not in ("struct", "array", "map")]
        df.select(*flat).write.jdbc(url, name, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table; with ``column`` and bounds it is read as ``num_partitions``
    range queries in parallel."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=props)
