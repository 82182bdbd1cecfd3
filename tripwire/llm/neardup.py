"""Near-duplicate documents by weighted MinHash and banded joins.

A document is its word shingles with their counts as weights.  Every shingle
owns a strip of the plane of weight and rank into which darts fall at places set
by hashes alone.  A document holds the darts below its weights; of those with
one coordinate it keeps the earliest.  Two documents keep the same dart with a
probability equal to their weighted Jaccard similarity.  Only about k log k darts
per document are thrown, however long it is.

Documents that agree in a whole band of coordinates are compared by their
shingles, and classes are the connected components of the pairs that pass.  First
each document meets one other of its bands, which settles most.  Bands that still
hold several classes are then compared in tiles: a task counts the shingles that each
two documents of a tile share by matrix products, and only returns links that join
classes, so that a large group costs no row for each of its pairs.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import components
from tripwire.llm.texts import Memo, slices, small_batches, staged, strings

WORDS, SIMILARITY = 5, 0.8

#: 25 bands of 5 coordinates miss a pair of similarity 0.8 once in 20,000.
BANDS, ROWS = 25, 5

#: Documents compared at once, shingles counted at once, and rows of a task's call.
TILE_ROWS, COLUMNS, CALL_ROWS = 256, 8192, 1024


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    x = (x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x1234567) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def dart_minhash(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, docs: int, k: int) -> np.ndarray:
    """Signatures (docs x k) of weighted sets given as rows of document number,
    element key and weight.  Every document must have an element."""
    total = np.bincount(doc, weight, docs)
    limit = k * (np.log(k) + 3) / total
    # A weight's region is cut at powers of two, so that all documents share it.
    layers = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(key)), layers)
    layer = np.arange(len(row)) - np.repeat(np.cumsum(layers) - layers, layers)
    low = np.where(layer == 0, 0.0, 2.0 ** (layer - 1))
    width = np.where(layer == 0, 1.0, low)
    strip, owner, top = mixed(key[row] + layer.astype(np.uint64), 1), doc[row], weight[row]
    earliest, kept = np.full(docs * k, np.inf), np.zeros(docs * k, np.uint64)
    todo = np.ones(docs, bool)
    while todo.any():
        at = np.flatnonzero(todo[owner])
        rank, throw = np.zeros(len(at)), 0
        while len(at):
            dart = mixed(strip[at], 16 + throw)
            rank = rank - np.log(uniform(dart)) / width[at]
            near = rank < limit[owner[at]]
            at, rank, dart = at[near], rank[near], dart[near]
            inside = low[at] + width[at] * (1 - uniform(mixed(dart, 2))) < top[at]
            hit, place = dart[inside], mixed(dart[inside], 3) % np.uint64(k)
            slot = owner[at[inside]] * k + place.astype(np.int64)
            np.minimum.at(earliest, slot, rank[inside])
            first = rank[inside] == earliest[slot]
            kept[slot[first]] = hit[first]
            throw += 1
        # A coordinate that no dart has reached needs a longer throw.
        todo = np.isinf(earliest).reshape(docs, k).any(1)
        limit *= 2
    return kept.reshape(docs, k)


def shingles(text: str, memo: dict, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a text's word shingles, in lower case.  A shorter text
    is one shingle; a text without words has none."""
    split = text.lower().split()
    hashes = np.fromiter(map(memo.__getitem__, split), np.uint64, len(split))
    n = min(words, len(hashes))
    keys = np.zeros(len(hashes) - n + 1 if n else 0, np.uint64)
    for i in range(n):
        keys = mixed(keys + hashes[i:i + len(keys)], 5)
    return np.unique(keys, return_counts=True)


def word_hash(word: str) -> int:
    data = word.encode("utf-8", "surrogatepass")
    return zlib.crc32(data) << 32 | zlib.crc32(data, 0xABCDEF)


def _signatures(words: int):
    def run(batches):
        memo = Memo(word_hash)
        for batch in slices(batches):
            sets = [shingles(t, memo, words) for t in strings(batch)]
            full = np.array([i for i, (k, _) in enumerate(sets) if len(k)], dtype=np.int64)
            if not len(full):
                continue
            sizes = [len(sets[i][0]) for i in full]
            key = np.concatenate([sets[i][0] for i in full])
            weight = np.concatenate([sets[i][1] for i in full]).astype(np.float64)
            kept = dart_minhash(np.repeat(np.arange(len(full)), sizes), key, weight, len(full), BANDS * ROWS)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for r in range(ROWS):
                bands = mixed(bands + kept[:, r * BANDS:(r + 1) * BANDS], 7)
            bands += np.arange(BANDS, dtype=np.uint64)
            whole = mixed(np.add.reduceat(mixed(key, 8) * weight.astype(np.uint64),
                                          np.cumsum([0, *sizes[:-1]])), 9)
            offsets = pa.array(np.arange(len(full) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(full)), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                names=["id", "whole", "bands"])

    return run


def _sets(words: int):
    """Shingles as 32-bit keys; the second one of a kind has a key of its own,
    and so on, so that sets of keys compare like the counts."""

    def run(batches):
        memo = Memo(word_hash)
        for batch in slices(batches):
            out = []
            for text in strings(batch):
                keys, counts = shingles(text, memo, words)
                again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                out.append((mixed(np.repeat(keys, counts) + again.astype(np.uint64), 6) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            offsets = pa.array(np.cumsum([0, *map(len, out)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(out)))],
                names=["id", "keys"])

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many keys each two different sets have in common."""
    owner, keys = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
    order = np.argsort(keys, kind="stable")
    owner, keys = owner[order], keys[order]
    alike = keys[1:] == keys[:-1]
    repeated = np.append(alike, False) | np.append(False, alike)
    owner, keys = owner[repeated], keys[repeated]
    column = np.cumsum(np.append(0, keys[1:] != keys[:-1])) if len(keys) else keys
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(keys) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), column[b - 1] - start + 1), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    return shared


def _joining_links(similarity: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for places in rows.groupby("tile", sort=False).indices.values():
            ids, roots = (rows[c].to_numpy()[places] for c in ("id", "root"))
            sets = [rows["keys"].iat[i] for i in places]
            size, both = np.array([len(x) for x in sets]), shared_counts(sets)
            near = both >= similarity * (size[:, None] + size - both)
            i, j = np.nonzero(near & (roots[:, None] < roots))
            # One link for each two classes, and none that closes a circle.
            _, once = np.unique(np.stack([roots[i], roots[j]]), axis=1, return_index=True)
            parent = {r: r for r in roots.tolist()}
            for a, b in zip(i[once], j[once], strict=True):
                x, y = int(roots[a]), int(roots[b])
                while parent[x] != x:
                    x = parent[x]
                while parent[y] != y:
                    y = parent[y]
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    found.append((ids[a], ids[b], roots[a], roots[b]))
        return pd.DataFrame(found, columns=["a", "b", "root_a", "root_b"], dtype="int64")

    return run


def _near_tiles(bands: DataFrame, turn: int) -> DataFrame:
    """(id, root, tile): bands (band, id, root, n) dealt to tiles, in another way each turn."""
    tile = F.pmod(F.xxhash64("band", "id", F.lit(turn)), F.ceil(F.col("n") / TILE_ROWS))
    return bands.select("id", "root", F.xxhash64("band", tile).alias("tile"))


def _far_tiles(bands: DataFrame) -> DataFrame:
    """(id, root, tile): tiles in which all documents of a band meet, except for those of
    its largest class, which do not meet each other."""
    classes = bands.groupBy("band", "root").agg(F.count("*").alias("size"))
    parts = lambda size: F.ceil(size * 2 / TILE_ROWS).cast("int")
    classes = classes.groupBy("band").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"), parts(F.max("size")).alias("main_parts"),
        parts(F.sum("size") - F.max("size")).alias("parts"))
    dealt = bands.join(classes, "band").withColumn("inside", F.col("root") == F.col("main"))
    place = F.pmod(F.xxhash64("id"), F.when(F.col("inside"), F.col("main_parts")).otherwise(F.col("parts")))
    dealt = dealt.withColumn("part", F.when(F.col("inside"), F.col("parts")).otherwise(0) + place)
    last = F.col("parts") + F.when(F.col("inside"), 0).otherwise(F.col("main_parts")) - 1
    meets = F.explode(F.filter(F.sequence(F.lit(0), last), lambda p: p != F.col("part"))).alias("other")
    return dealt.select("*", meets).select(
        "id", "root", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))


def _connected(bands: DataFrame, sets: DataFrame, links: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Compare the documents of ``bands`` (band, id) that ``links`` (a, b) leaves in
    several classes.  Returns the classes (id, root) and all links.

    In a large band each document first meets those of two tiles.  One that is like many
    others is in their class after that, and only the rest of the band meets all of it:
    neither the rows of the tiles nor the links grow with the square of a class."""
    roots = components(links)
    bands = staged(bands.join(bands.groupBy("band").agg(F.count("*").alias("n")), "band"), "bands")
    for turn in range(3):
        classed = staged(bands.where(F.col("n") > (TILE_ROWS if turn else 1)).join(roots, "id", "left").select(
            *bands.columns, F.coalesce("root", "id").alias("root")), "bands")
        undecided = classed.groupBy("band").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi")
        classed = classed.join(undecided.select("band"), "band")
        tiles = staged(_near_tiles(classed, turn) if turn < 2 else _far_tiles(classed), "tiles")
        calls = math.ceil(tiles.count() / CALL_ROWS)
        if not calls:
            break
        found = staged(tiles.join(sets, "id").groupBy(F.pmod("tile", F.lit(calls))).applyInPandas(
            _joining_links(similarity), "a long, b long, root_a long, root_b long"), "links")
        links = links.unionByName(found.select("a", "b"))
        # Only the classes' roots are connected further.
        last = components(found.select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))).select(
            F.col("id").alias("root"), F.col("root").alias("last"))
        nodes = roots.unionByName(last.select(F.col("root").alias("id"), "root")).distinct()
        roots = staged(nodes.join(last, "root", "left").select("id", F.coalesce("last", "root").alias("root")), "roots")
    return roots, links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (smallest id of the
    class), ``class_size`` and ``links`` (pairs that confirm the document).

    Ids are whole numbers.  Texts without words, and null, are alone.  Texts with
    equal shingles are one node; further copies cost no comparison.  Every two
    texts that share a band are either compared or in one class already.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = staged(rows.mapInArrow(_signatures(words), "id long, whole long, bands array<long>"), "signatures")
    first = signed.groupBy("whole").agg(F.min("id").alias("node"))
    copies = staged(signed.select("id", "whole").join(first, "whole").select("id", "node"), "copies")
    nodes = copies.where("id = node").distinct()
    bands = signed.join(nodes, "id", "left_semi").select("id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    open_bands = staged(bands.join(shared, "band"), "bands")
    wanted = open_bands.select("id").distinct()
    sets = staged(rows.join(wanted, "id", "left_semi").mapInArrow(_sets(words), "id long, keys array<int>")
                  .dropDuplicates(["id"]), "shingles")
    side = lambda n: sets.select(F.col("id").alias(n), F.col("keys").alias(f"keys_{n}"))
    heads = open_bands.groupBy("band").agg(F.min("id").alias("a"))
    pairs = open_bands.join(heads, "band").where("id != a").groupBy(F.col("id").alias("b")).agg(F.min("a").alias("a"))
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    passed = staged(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where(both >= similarity * (F.size("keys_a") + F.size("keys_b") - both)).select("a", "b"), "links")
    roots, links = _connected(open_bands, sets, passed, similarity)
    links = links.distinct()
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    classes = copies.join(roots.withColumnRenamed("id", "node"), "node", "left").join(ends, "node", "left")
    classes = classes.select("id", F.coalesce("root", "node").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    classes = rows.select("id").join(classes.distinct(), "id", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select(F.col("id").alias("doc_id"), "class_id", "class_size", "links")
