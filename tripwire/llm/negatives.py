"""Mines hard negatives: rows of another label that score close to a positive.

Scores are inner products.  Adding one component that gives all rows the same norm
turns them into distances, so that a window of scores becomes a ring around the
anchor.  Rows are searched by a multiway hyperplane tree: a node has several split
points, each row belongs to the nearest, and for every split point the node knows
the range of its distances to the rows of every branch.  A branch whose range the
ring does not meet is left out.  Leaves are scored exactly.

The root of the tree is shared by the cluster.  Its branches are cut into shards,
each with a tree of its own, and anchors only go to shards that their ring meets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.texts import staged

# Branches of the shared root and of every other node.
ROOT_BRANCHES, BRANCHES = 64, 8
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 8192, 2048, 128

LOWEST, HIGHEST = -(1 << 52), 1 << 52

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def distances(queries: np.ndarray, split: np.ndarray, norm2: float) -> np.ndarray:
    """Distances from queries to split points that were raised to one norm."""
    squares = (queries ** 2).sum(1)[:, None] + norm2 - 2 * (queries @ split.T)
    return np.sqrt(np.maximum(squares, 0))


def between(points: np.ndarray, split: np.ndarray, norm2: float) -> np.ndarray:
    """Distances from points to split points, both raised to one norm."""
    lift = lambda x: np.sqrt(np.maximum(norm2 - (x ** 2).sum(1), 0))
    inner = points @ split.T + np.outer(lift(points), lift(split))
    return np.sqrt(np.maximum(2 * (norm2 - inner), 0))


def rings(queries: np.ndarray, low: np.ndarray, high: np.ndarray, norm2: float) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer radius of the rings that hold all scores from low to high.
    Half a unit to each side covers rounding, as scores are whole numbers."""
    squares = (queries ** 2).sum(1) + norm2
    outer = squares - 2 * low + 1
    return (np.sqrt(np.maximum(squares - 2 * high - 1, 0)),
            np.where(outer < 0, -1.0, np.sqrt(np.maximum(outer, 0))))


def met(away: np.ndarray, inner: np.ndarray, outer: np.ndarray, nearest: np.ndarray, farthest: np.ndarray,
        slack: float) -> np.ndarray:
    """Which branches (columns) may hold rows in each query's ring, by the ranges
    ``nearest`` to ``farthest`` of every split point (rows) to every branch."""
    gap, reach = np.zeros((len(away), nearest.shape[1])), np.full((len(away), nearest.shape[1]), np.inf)
    for i in range(len(nearest)):
        d = away[:, i, None]
        gap = np.maximum(gap, np.maximum(d - farthest[i], nearest[i] - d))
        reach = np.minimum(reach, d + farthest[i])
    return (gap - slack <= outer[:, None]) & (reach + slack >= inner[:, None])


class HyperplaneTree:
    """Search over one shard.  ``points``, ``labels`` and ``ids`` are its rows."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, ids: np.ndarray, norm2: float):
        self.points, self.labels, self.ids, self.norm2 = points, labels, ids, norm2
        self.slack = 1e-6 * np.sqrt(norm2) + 1e-6
        self.draw = np.random.default_rng(7)
        self.root = self.grow(np.arange(len(points)))

    def grow(self, rows: np.ndarray):
        """A leaf (its rows), or (split points, those with branches, nearest,
        farthest, branches)."""
        if len(rows) <= LEAF_ROWS:
            return rows
        split = self.points[self.draw.choice(rows, BRANCHES, replace=False)]
        away = between(self.points[rows], split, self.norm2)
        home = away.argmin(1)
        taken, sizes = np.unique(home, return_counts=True)
        if sizes.max() > 0.9 * len(rows):
            return rows  # Mostly copies of one row, which no plane parts.
        nearest, farthest = (np.array([f(away[home == b], axis=0) for b in taken]).T for f in (np.min, np.max))
        return split, taken, nearest, farthest, [self.grow(rows[home == b]) for b in taken]

    def search(self, asks: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of ask, id, score) of the k best rows in each ask's window.  An
        ask has id, vector, label, low, high, and same: whether it wants rows of
        its own label, itself left out, or of others."""
        low = asks["low"].astype(np.float64)
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        todo = [(self.root, np.arange(len(low)))]
        while todo:
            node, live = todo.pop()
            queries = asks["vector"][live]
            inner, outer = rings(queries, low[live], asks["high"][live], self.norm2)
            if isinstance(node, tuple):
                split, taken, nearest, farthest, branches = node
                away = distances(queries, split, self.norm2)
                meets = met(away, inner, outer, nearest, farthest, self.slack)
                # The last one added is searched first: the closest on average.
                for b in np.argsort(-away[:, taken].mean(0)):
                    if meets[:, b].any():
                        todo.append((branches[b], live[meets[:, b]]))
                continue
            for rows in np.array_split(node, max(1, len(node) // (8 * LEAF_ROWS))):
                scores = queries @ self.points[rows].T
                alike = self.labels[rows] == asks["label"][live, None]
                fits = (scores >= low[live, None]) & (scores <= asks["high"][live, None])
                fits &= np.where(asks["same"][live, None], alike & (self.ids[rows] != asks["id"][live, None]), ~alike)
                q, p = np.nonzero(fits)
                if len(q):
                    best = self.merge(best, [live[q], self.ids[rows[p]], scores[q, p]], low, k)
        return best[0], best[1], best[2].astype(np.int64)

    @staticmethod
    def merge(best, found, low, k):
        """The k best of both; the k-th score becomes the ask's new ``low``."""
        q, i, s = (np.concatenate(x) for x in zip(best, found, strict=True))
        order = np.lexsort((i, -s, q))
        q, i, s = q[order], i[order], s[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        last = place == k - 1
        low[q[last]] = np.maximum(low[q[last]], s[last])
        return [x[place < k] for x in (q, i, s)]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


class SharedRoot:
    """The tree's first node: split points, and ranges of distances from each to
    the rows of every branch.  Its size does not depend on the number of rows."""

    def __init__(self, rows: DataFrame):
        """``rows`` has id, vector and label.  Split points are picked by a hash of
        the id; every row is dealt to a branch, cut into shards."""
        self.norm2 = float(rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))).first()[0] or 0)
        picked = rows.orderBy(F.xxhash64("id"), "id").limit(ROOT_BRANCHES).collect()
        self.split = split = np.unique(np.array([r["vector"] for r in picked], np.float64), axis=0)
        norm2, slack = self.norm2, 1e-6 * np.sqrt(self.norm2) + 1e-6

        def deal(frames):
            for f in frames:
                if len(f):
                    yield f.assign(branch=between(_matrix(f["vector"]), split, norm2).argmin(1).astype(np.int32))

        def ranges(frames):
            nearest = np.full((len(split), len(split)), np.inf)
            farthest = np.full((len(split), len(split)), -np.inf)
            size = np.zeros(len(split), np.int64)
            for f in frames:
                if len(f):
                    away, home = between(_matrix(f["vector"]), split, norm2), f["branch"].to_numpy()
                    np.minimum.at(nearest.T, home, away)
                    np.maximum.at(farthest.T, home, away)
                    size += np.bincount(home, minlength=len(split))
            i, b = np.nonzero(np.isfinite(nearest))
            yield pd.DataFrame({"i": i, "branch": b, "nearest": nearest[i, b], "farthest": farthest[i, b], "size": size[b]})

        dealt = staged(rows.mapInPandas(deal, "id long, label long, vector array<double>, branch int"), "branches")
        table = dealt.mapInPandas(ranges, "i int, branch int, nearest double, farthest double, size long").groupBy(
            "i", "branch").agg(F.min("nearest"), F.max("farthest"), F.sum("size")).collect()
        self.nearest = np.full((len(split), len(split)), np.inf)
        self.farthest = np.full((len(split), len(split)), -np.inf)
        self.shards = np.zeros(len(split), np.int64)
        for i, b, nearest, farthest, size in table:
            self.nearest[i, b], self.farthest[i, b] = nearest, farthest
            self.shards[b] = -(-size // SHARD_ROWS)
        self.slack = slack
        counts = F.array(*(F.lit(int(s)) for s in self.shards))
        part = F.pmod(F.xxhash64("id"), F.element_at(counts, F.col("branch") + 1))
        self.rows = dealt.select("id", "vector", "label", (part * ROOT_BRANCHES + F.col("branch")).alias("shard"))

    def routed(self, asks: DataFrame, first: bool) -> DataFrame:
        """Each ask once for every shard that its ring meets: only for the first,
        its closest, or for all others."""
        split, norm2, nearest, farthest, shards, slack = (
            self.split, self.norm2, self.nearest, self.farthest, self.shards, self.slack)

        def route(frames):
            for f in frames:
                if not len(f):
                    continue
                queries = _matrix(f["vector"])
                away = distances(queries, split, norm2)
                wide, narrow = (met(away, *rings(queries, f[low].to_numpy(), f["high"].to_numpy(), norm2),
                                    nearest, farthest, slack) & (shards > 0) for low in ("low", "floor"))
                # The first shard does not depend on the floor, so both passes agree.
                home = np.where(wide, away, np.inf).argmin(1)
                own = f["id"].to_numpy() % np.maximum(shards[home], 1) * ROOT_BRANCHES + home
                if first:
                    to = [[o] if w.any() else [] for o, w in zip(own, wide, strict=True)]
                else:
                    to = [[s for b in np.flatnonzero(n) for s in range(b, shards[b] * ROOT_BRANCHES, ROOT_BRANCHES) if s != o]
                          for o, n in zip(own, narrow, strict=True)]
                yield f.assign(shards=to)

        schema = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in asks.schema) + ",shards array<long>"
        return asks.mapInPandas(route, schema).withColumn("shard", F.explode("shards")).drop("shards")

    def search(self, asks: DataFrame, k: int) -> DataFrame:
        """(id, positive, rank, found, score): the k best rows in the window of each
        ask, ties to the smaller id.  Asks have id, positive (null, or what tells
        apart asks of one id), vector, label, same, low and high."""
        norm2, schema = self.norm2, "id long, positive long, found long, score long"

        def run(asks: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
            if not len(asks) or not len(points):
                return pd.DataFrame({c: [] for c in ("id", "positive", "found", "score")}, dtype="int64")
            tree = HyperplaneTree(_matrix(points["vector"]), points["label"].to_numpy(), points["id"].to_numpy(), norm2)
            columns = {c: asks[c].to_numpy() for c in ("id", "label", "same", "high")}
            q, i, s = tree.search(columns | {"low": asks["floor"].to_numpy(), "vector": _matrix(asks["vector"])}, k)
            return pd.DataFrame({"id": asks["id"].to_numpy()[q], "positive": asks["positive"].to_numpy()[q],
                                 "found": i, "score": s})

        def meet(asks: DataFrame) -> DataFrame:
            # A shard that very many anchors go to serves them in blocks.
            blocks = asks.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
            each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            points = self.rows.join(blocks, "shard").select("shard", each.alias("block"), "id", "vector", "label")
            asks = asks.join(blocks.select(F.col("shard").alias("_s"), "blocks"), F.col("shard") == F.col("_s")).withColumn(
                "block", F.pmod(F.xxhash64("id", "positive"), "blocks").cast("int")).drop("_s", "blocks")
            return asks.groupBy("shard", "block").cogroup(points.groupBy("shard", "block")).applyInPandas(run, schema)

        asks = staged(asks.withColumn("floor", F.col("low")), "asks")
        first = staged(meet(staged(self.routed(asks, True), "routed")), "found")
        floors = first.groupBy("id", "positive").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(
            F.col("n") >= k).select(F.col("id").alias("_id"), F.col("positive").alias("_positive"), "kth")
        same = (F.col("id") == F.col("_id")) & (F.col("positive") == F.col("_positive"))
        rest = asks.join(floors, same, "left").withColumn("floor", F.coalesce("kth", "low")).drop("_id", "_positive", "kth")
        found = first.unionByName(meet(staged(self.routed(rest, False), "routed")))
        best = Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def sound(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector without nulls, as doubles."""
    whole = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    return rows.where(whole & F.forall("vector", lambda v: v.isNotNull())).select(
        "id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label,
    the best ``negatives`` rows of other labels whose score is from ``low`` to
    ``high`` percent of the positive's.

    Both tables have id, label and vector: whole numbers whose products are exact
    up to 2^52.  Rows with a null in any of them take no part.  Vectors of
    different lengths count as filled up with zeros.  Ties go to the smaller id.
    An anchor without other rows of its label has no positives, and a positive
    with a score below zero no negatives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.
    """
    rows, anchors = staged(sound(rows), "rows"), sound(anchors)
    longest = rows.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    width = max(1, longest)
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)
    anchors = staged(anchors.withColumn("vector", filled), "anchors")
    root = SharedRoot(rows.withColumn("vector", filled))
    asked = anchors.select("id", F.lit(-1).cast("long").alias("positive"), "vector", "label", F.lit(True).alias("same"),
                           F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = staged(root.search(asked, positives).select("id", F.col("found").alias("positive"), F.col("score").alias("best")),
                  "positives")
    share = lambda percent: F.lit(percent) * F.col("best")
    windows = near.where("best >= 0").join(anchors, "id").select(
        "id", "positive", "vector", "label", F.lit(False).alias("same"),
        F.ceil(share(low) / 100).cast("long").alias("low"), F.floor(share(high) / 100).cast("long").alias("high"))
    return root.search(windows, negatives).join(near, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("found").alias("negative_id"),
        F.col("best").alias("positive_score"), F.col("score").alias("negative_score"))
