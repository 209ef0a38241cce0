"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are dealt to shards of bounded size. Each shard has a hierarchy of graphs: every
vector is in the lowest, a random few are in the next, and so on. A search descends from
the top and follows links to ever closer vectors. Graphs are stored as flat arrays of
neighbours, a row of the index per shard. A shard is sent to a task once and followed by the
blocks of queries that search it; the nearest of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.session import ensure_package_on_executors, materialize

LINKS = 16
SHARD_ROWS = 16384
QUERY_ROWS = 512  # searched at once
TASK_QUERIES = 1 << 16  # searched in one copy of a shard
_BATCH = 256
_FAR = np.float32(np.inf)


def _distances(vectors: np.ndarray, points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its row of vectors; infinite where that is -1."""
    near = vectors[to] - points[:, None]
    return np.where(to < 0, _FAR, np.einsum("qkd,qkd->qk", near, near))


def search_layer(vectors: np.ndarray, graph: np.ndarray, points: np.ndarray, entry: np.ndarray, width: int,
                 at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest found for every point (ids and squared distances, nearest
    first, -1 where there are fewer), following links from the ``entry`` vectors."""
    rows = np.arange(len(points))[:, None]
    seen = np.zeros((len(points), len(vectors) + 1), bool)  # the last column stands for -1
    seen[:, -1] = True
    ids = np.full((len(points), width), -1)
    ids[:, :entry.shape[1]] = entry
    seen[rows, ids] = True
    found = _distances(vectors, points, ids)
    order = np.argsort(found, axis=1)
    ids, found = np.take_along_axis(ids, order, 1), np.take_along_axis(found, order, 1)
    done = ids < 0
    while not done.all():
        first = np.argsort(done, axis=1, kind="stable")[:, :at_once]  # the nearest not yet looked at
        start = np.where(np.take_along_axis(done, first, 1), -1, np.take_along_axis(ids, first, 1))
        np.put_along_axis(done, first, True, 1)
        new = np.where(start[:, :, None] < 0, -1, graph[start]).reshape(len(points), -1)
        new = np.where(seen[rows, new], -1, new)
        new.sort(axis=1)  # two of the vectors may link to the same one
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[rows, new] = True
        ids = np.concatenate((ids, new), 1)
        found = np.concatenate((found, _distances(vectors, points, new)), 1)
        done = np.concatenate((done, new < 0), 1)
        order = np.argsort(found, axis=1, kind="stable")[:, :width]
        ids, found, done = (np.take_along_axis(x, order, 1) for x in (ids, found, done))
    return ids, found


def _spread(vectors: np.ndarray, ids: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links of each row: nearest first, but none that is closer to a chosen
    one than to the row's own vector, as long as others are left to fill up with."""
    order = np.argsort(found, axis=1, kind="stable")
    ids, found = np.take_along_axis(ids, order, 1), np.take_along_axis(found, order, 1)
    near = vectors[ids]
    squares = np.einsum("qkd,qkd->qk", near, near)
    between = squares[:, :, None] + squares[:, None] - 2 * near @ near.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        hidden = (chosen[:, :k] & (between[:, k, :k] < found[:, k, None])).any(1)
        chosen[:, k] = (ids[:, k] >= 0) & ~hidden & (chosen.sum(1) < most)
    rank = np.where(ids < 0, 2, np.where(chosen, 0, 1))
    return np.take_along_axis(ids, np.argsort(rank, axis=1, kind="stable"), 1)[:, :most]


def build_graphs(vectors: np.ndarray, width: int = 64, links: int = LINKS) -> list[np.ndarray]:
    """The neighbours of every vector in each layer, the lowest first; -1 fills up. The
    first vectors are those of the highest layers: layer k holds the first ``len(graph)``."""
    n = len(vectors)
    sizes = [n]
    while sizes[-1] > 4 * links:
        sizes.append(sizes[-1] // links)
    graphs = [np.full((size, 2 * links), -1) for size in sizes]
    first = 0
    while first < n:
        last = min(n, first + min(_BATCH, max(first, links)))
        new = np.arange(first, last)
        entry = np.zeros((len(new), 1), int)
        for graph in reversed(graphs):
            size = len(graph)
            if first:
                near, found = search_layer(vectors, graph, vectors[new], entry, width if first < size else 1)
                entry = near[:, :1]
            if first >= size:
                continue
            own = new[new < size]
            among = np.where(own[:, None] == own, -1, own)
            ids = np.concatenate((near[:len(own)], among), 1) if first else among
            ids = np.concatenate((ids, np.full((len(own), 1), -1)), 1)
            found = _distances(vectors, vectors[own], ids)
            best = np.argsort(found, axis=1, kind="stable")[:, :width]
            ids, found = np.take_along_axis(ids, best, 1), np.take_along_axis(found, best, 1)
            mine = _spread(vectors, ids, found, links)
            graph[own, :mine.shape[1]] = mine
            _link_back(vectors, graph, np.repeat(own, mine.shape[1]), mine.ravel())
        first = last
    return graphs


def _link_back(vectors: np.ndarray, graph: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
    """Add the links' other direction; where a vector has too many, those that spread best stay."""
    keep = target >= 0
    source, target = source[keep], target[keep]
    keep = ~(graph[target] == source[:, None]).any(1)
    source, target = source[keep], target[keep]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    if not len(nodes):
        return
    more = np.full((len(nodes), counts.max()), -1)
    more[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    most = graph.shape[1]
    for a in range(0, len(nodes), 512):
        part = nodes[a:a + 512]
        ids = np.concatenate((graph[part], more[a:a + 512]), 1)
        graph[part] = _spread(vectors, ids, _distances(vectors, vectors[part], ids), most)


def search(vectors: np.ndarray, graphs: list[np.ndarray], points: np.ndarray, width: int) -> np.ndarray:
    """The vectors found nearest to each point; -1 fills up."""
    entry = np.zeros((len(points), 1), int)
    for graph in reversed(graphs[1:]):
        entry = search_layer(vectors, graph, points, entry, 4)[0][:, :1]
    return search_layer(vectors, graphs[0], points, entry, width)[0]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that are not all zero."""
    return vectors.filter(F.expr(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x))"
        " and exists(embedding, x -> x != 0)"))


def build_index(vectors: DataFrame, k: int = 10) -> DataFrame:
    """An index of ``(vec_id, embedding)`` for searches of up to ``k`` neighbours, a row per
    shard. Equal vectors are one point of the graph with their ``k`` + 1 smallest ids, all
    that a search can return of them."""
    ensure_package_on_executors(vectors.sparkSession)
    rows = usable(vectors).select("vec_id", "embedding").withColumn("content", F.xxhash64("embedding"))
    same = Window.partitionBy("content", "embedding").orderBy("vec_id")
    rows = (rows.dropDuplicates(["vec_id", "content"]).withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1))
    shards = -(-rows.count() // SHARD_ROWS) or 1
    rows = rows.select("vec_id", "embedding", F.size("embedding").alias("dim"), F.expr(f"pmod(content, {shards})").alias("shard"))

    def run(table: pa.Table) -> pa.Table:
        dim = table.column("dim")[0].as_py()
        ids = table.column("vec_id").to_numpy()
        raw = np.array(table.column("embedding").combine_chunks().flatten(), np.float64).reshape(-1, dim)
        order = np.lexsort((ids, *raw.T))
        raw, ids = raw[order], ids[order]
        first = np.flatnonzero(np.concatenate(([True], (raw[1:] != raw[:-1]).any(1))))
        counts = np.diff(np.append(first, len(ids)))
        # Random order, so that every layer is a random sample.
        mixed = np.random.default_rng(0).permutation(len(first))
        ids = np.concatenate([ids[first[i]:first[i] + counts[i]] for i in mixed])
        points = raw[first[mixed]]
        graphs = build_graphs(points.astype(np.float32))
        return pa.table({
            "shard": table.column("shard").slice(0, 1), "dim": table.column("dim").slice(0, 1),
            "ids": pa.array([ids.astype(np.int64).tobytes()]), "counts": pa.array([counts[mixed].astype(np.int32).tobytes()]),
            "points": pa.array([points.tobytes()]),
            "graphs": pa.array([[g.astype(np.int32).tobytes() for g in graphs]], pa.list_(pa.binary()))})

    return materialize(rows.groupBy("shard", "dim").applyInArrow(
        run, "shard long, dim int, ids binary, counts binary, points binary, graphs array<binary>"), "neighbours")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10, width: int = 96) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance in double
    precision) of the ``k`` nearest found for each of the ``queries`` (``vec_id``, ``embedding``),
    without the query's own id; ties go to the smaller id. Vectors of another length, zero
    vectors and those with null or non-finite components take no part."""
    ensure_package_on_executors(index.sparkSession)
    queries = usable(queries).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    n = queries.count()
    blocks, copies = -(-n // QUERY_ROWS) or 1, -(-n // TASK_QUERIES) or 1
    packed = (queries.groupBy(F.expr(f"pmod(xxhash64(vec_id), {blocks})").alias("block"), F.size("embedding").alias("dim"))
              .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries")))
    task = ["shard", "dim", "copy"]
    asking = packed.join(index.select("shard", "dim"), "dim").select("shard", "dim", F.expr(f"block % {copies}").alias("copy"), "queries")
    held = index.withColumn("copy", F.expr(f"explode(sequence(0L, {copies - 1}L))"))
    # Each copy of a shard comes before its queries.
    rows = (held.unionByName(asking, allowMissingColumns=True).repartition(*task)
            .sortWithinPartitions(*task, F.col("queries").isNotNull()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                asked = get("queries")
                if asked is None:
                    ids, counts = np.frombuffer(get("ids"), np.int64), np.frombuffer(get("counts"), np.int32)
                    raw = np.frombuffer(get("points")).reshape(-1, get("dim"))
                    vectors = raw.astype(np.float32)
                    graphs = [np.frombuffer(g, np.int32).reshape(-1, 2 * LINKS) for g in get("graphs")]
                    starts = np.cumsum(counts) - counts
                    continue
                points = np.array([q["embedding"] for q in asked], np.float64)
                out = []
                for query, point, near in zip(asked, points, search(vectors, graphs, points.astype(np.float32), width)):
                    near = near[near >= 0]
                    exact = np.sqrt(((raw[near] - point) ** 2).sum(1))
                    own = np.concatenate([ids[starts[i]:starts[i] + counts[i]] for i in near])
                    exact = np.repeat(exact, counts[near])
                    other = own != query["vec_id"]
                    own, exact = own[other], exact[other]
                    best = np.lexsort((own, exact))[:k]
                    out.append((np.full(len(best), query["vec_id"]), own[best], exact[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (rows.mapInArrow(run, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
