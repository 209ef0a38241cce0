"""The closest known names for names that a lookup misses, without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions import text as tx


def with_letters_deleted(key: str, most: int) -> Column:
    """All texts that a key becomes when up to ``most`` of its characters are deleted."""
    column, found = F.col(key), F.array(F.col(key))
    for _ in range(most):
        found = F.array_distinct(F.flatten(F.transform(found, lambda s: F.concat(
            F.array(s), F.transform(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
                                    lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))))))
    return F.when(column.isNotNull(), found)


def closest_names(missed: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each missed name, the known names of its ``kind`` at the smallest distance, all that tie.

    Names (``kind``, ``name``) are compared by their name keys: ``distance`` is the number of
    characters to insert, delete or replace. Two keys within distance d become equal when up to d
    characters are deleted from each, so they meet in a join on what is left; only keys that meet
    are measured. Names with nothing within ``max_distance`` give no row.
    """
    missed = missed.withColumn("key", tx.name_key("name"))
    known = known.select("kind", F.col("name").alias("candidate"), tx.name_key("name").alias("known_key")).distinct()
    spark = missed.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    rest = F.explode(with_letters_deleted("key", max_distance)).alias("rest")
    known_rest = F.explode(with_letters_deleted("known_key", max_distance)).alias("rest")
    # Each key once, however many spellings it has. What is left of keys is many times larger than the
    # keys, which Spark's estimates don't see: without these settings it would gather the keys in
    # one task and send all that is left of them to every machine.
    keys = missed.select("kind", "key").distinct().repartition(tasks, "kind", "key")
    known_keys = known.select("kind", "known_key").distinct().repartition(tasks, "kind", "known_key")
    met = (keys.select("kind", "key", rest).join(known_keys.select("kind", "known_key", known_rest).hint("merge"), ["kind", "rest"])
           .select("kind", "key", "known_key").distinct()
           .withColumn("distance", F.levenshtein("key", "known_key")).filter(F.col("distance") <= max_distance))
    least = met.groupBy("kind", "key").agg(F.min("distance").alias("distance"))
    return (met.join(least, ["kind", "key", "distance"]).join(missed, ["kind", "key"]).join(known, ["kind", "known_key"])
            .select("kind", "name", "candidate", "distance", *[c for c in missed.columns if c not in ("kind", "name", "key")]))
