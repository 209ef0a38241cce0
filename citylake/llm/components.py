"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes
    of the edges ``(a, b)``.

    In each round every node takes the smallest root among its neighbours and then
    its root's root, so long chains shrink quickly; each round is written to the
    shared folder. Nodes must not be null.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                        .select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "a"), "a").groupBy("b").agg(F.min("root").alias("near"))
        spread = roots.join(near, F.col("node") == F.col("b")).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        beyond = roots.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
        new = materialize(spread.join(beyond, "root").select("node", "old", F.least("root", "beyond").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.filter("root != old").isEmpty():
            return roots
