"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards, each with a ball tree.  For a query q, no vector in
a ball of centre c and radius r scores above q.c + |q| r; leaves are visited in
the order of that bound until it falls below the query's k-th best score.  A
first pass over one shard gives every query a k-th score, which then prunes the
search of all others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.texts import staged

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8192, 4096, 128

NONE = -(1 << 62)


class BallTree:
    """Leaves of a ball tree: rows sorted by leaf, centres and radii."""

    def __init__(self, points: np.ndarray):
        self.order, bounds, todo = np.arange(len(points)), [], [(0, len(points))]
        while todo:
            a, b = todo.pop()
            rows = points[self.order[a:b]]
            spread = np.ptp(rows, axis=0)
            if b - a <= LEAF_ROWS or not spread.max():
                # Many copies of one vector are one ball of radius 0, cut to size.
                bounds += [(i, min(i + 8 * LEAF_ROWS, b)) for i in range(a, b, 8 * LEAF_ROWS)]
                continue
            middle = (b - a) // 2
            self.order[a:b] = self.order[a:b][np.argpartition(rows[:, spread.argmax()], middle)]
            todo += [(a, a + middle), (a + middle, b)]
        self.bounds = bounds
        leaves = [points[self.order[a:b]] for a, b in bounds]
        self.centres = np.array([x.mean(0) for x in leaves])
        self.radii = np.array([np.sqrt(((x - c) ** 2).sum(1).max()) for x, c in zip(leaves, self.centres, strict=True)])


def search(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
           points: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of query, id, score) of the k best other points of each query,
    leaving out those below its floor.  Ties go to the smaller id."""
    tree = BallTree(points)
    limit = queries @ tree.centres.T + np.sqrt((queries ** 2).sum(1))[:, None] * tree.radii
    limit += 1e-9 * np.abs(limit) + 1e-6
    visits = np.argsort(-limit, axis=1)
    floors = floors.astype(np.float64)
    best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for turn in range(visits.shape[1]):
        leaf = visits[:, turn]
        live = np.flatnonzero(limit[np.arange(len(leaf)), leaf] >= floors)
        if not len(live):
            break
        live = live[np.argsort(leaf[live], kind="stable")]
        found = [best]
        for rows in np.split(live, np.flatnonzero(np.diff(leaf[live])) + 1):
            a, b = tree.bounds[leaf[rows[0]]]
            members = tree.order[a:b]
            scores = queries[rows] @ points[members].T
            q, p = np.nonzero((scores >= floors[rows, None]) & (ids[members] != query_ids[rows, None]))
            found.append([rows[q], ids[members[p]], scores[q, p]])
        q, i, s = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((i, -s, q))
        q, i, s = q[order], i[order], s[order]
        first = np.searchsorted(q, np.arange(len(queries)))
        place = np.arange(len(q)) - first[q]
        last = place == k - 1
        floors[q[last]] = np.maximum(floors[q[last]], s[last])
        best = [x[place < k] for x in (q, i, s)]
    return best[0], best[1], best[2].astype(np.int64)


def _search_groups(k: int):
    def run(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        out = []
        # Vectors meet those of their own length.
        lengths = points["vector"].map(len)
        for n, qs in queries.groupby(queries["vector"].map(len)):
            ps = points[lengths == n]
            if n and len(ps):
                ids = qs["id"].to_numpy(np.int64)
                q, i, s = search(np.stack(qs["vector"]).astype(np.float64), ids, qs["floor"].to_numpy(np.int64),
                                 np.stack(ps["vector"]).astype(np.float64), ps["id"].to_numpy(np.int64), k)
                out.append(pd.DataFrame({"query_id": ids[q], "vec_id": i, "score": s}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k best vectors of each query by inner product, without the query's
    own id: query_id, rank (from 1), vec_id, score.

    Both tables have id (long) and vector (an array of whole numbers, so that
    scores are exact up to 2^53).  Ties go to the smaller id.  A query with
    fewer than k others gets all of them.  Rows that repeat an id each count.
    """
    n, m = vectors.count(), queries.count()
    shards, blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(m / BLOCK_ROWS))
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    asked = queries.select("id", "vector", dealt(blocks).alias("block"))
    home = F.pmod("block", F.lit(shards))
    points = vectors.select("id", "vector", dealt(shards).alias("shard"))
    schema = "query_id long, vec_id long, score long"

    def meet(asked: DataFrame, points: DataFrame) -> DataFrame:
        # Fresh columns, as both sides may come from one table.
        asked, points = (t.select(*(F.col(c).alias(c) for c in t.columns)) for t in (asked, points))
        return (asked.groupBy("block", "shard").cogroup(points.groupBy("block", "shard"))
                .applyInPandas(_search_groups(k), schema))

    own = F.filter(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.pmod(b, F.lit(shards)) == F.col("shard"))
    first = staged(meet(asked.select("*", F.lit(NONE).alias("floor"), home.alias("shard")),
                        points.select("*", F.explode(own).alias("block"))), "top-k")
    found = first
    if shards > 1:
        floors = first.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(NONE).alias("floor"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)
        rest = asked.join(floors, "id", "left").select(
            "id", "vector", "block", F.coalesce("floor", F.lit(NONE)).alias("floor"), F.explode(others).alias("shard"))
        away = F.filter(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.pmod(b, F.lit(shards)) != F.col("shard"))
        found = first.unionByName(meet(rest, points.select("*", F.explode(away).alias("block"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
