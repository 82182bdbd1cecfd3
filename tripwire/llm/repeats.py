"""Removing long passages that repeat across a corpus, by suffix arrays.

Text that repeats is found wherever it starts.  To make equal strings meet,
every window of the wanted length is dealt by the least hash among the short
strings inside it: neighbouring windows mostly share it and travel as one piece
of text, and pieces whose hash occurs once are left at home.  Each shard of
pieces gets a suffix array, refined by doubling the length compared, and the common prefixes of neighbours tell which windows are equal.  Pieces of a
very common passage are spread over several shards; what is left of those after
each shard's own pass is merged by sorted fingerprints.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.neardup import mixed
from tripwire.llm.texts import slices, small_batches, staged

#: Bytes of the strings whose least hash deals out a window.
SEED = 24

#: Most windows in a piece.
PIECE_WINDOWS = 4096

#: Bytes of text in a shard, pieces of one hash in a shard, rows in a merge.
SHARD_BYTES, SHARD_PIECES, MERGE_ROWS = 1 << 20, 5000, 200_000


def suffix_array(text: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  ``text`` joins pieces that
    start at ``heads``; suffixes end with their piece, and of two that are then
    equal the one of the earlier piece is first.

    Suffixes are sorted by their first 7 bytes; then only groups that are still
    equal are sorted by the ranks of what follows, which doubles the length
    compared each time.
    """
    n, pieces = len(text), len(heads)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.concatenate([heads[1:], [n]])
    piece = np.repeat(np.arange(pieces), ends - heads)
    left = ends[piece] - np.arange(n)
    key = np.zeros(n, np.uint64)
    padded = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for i in range(7):
        key = key << np.uint64(8) | padded[i:i + n] * (left > i)
    key = key << np.uint64(8) | np.minimum(left, 7).astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    starts = np.concatenate([[True], key[1:] != key[:-1]])
    places, rank = np.arange(n), np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, places, 0))
    reach = 7
    while True:
        open_places = np.flatnonzero(~(starts & np.concatenate([starts[1:], [True]])))
        if not len(open_places):
            return order
        group = order[open_places]
        after = np.minimum(group + reach, n - 1)
        rest = np.where(left[group] > reach, rank[after] + pieces, piece[group])
        key = rank[group] << 32 | rest
        again = np.argsort(key)
        group, key = group[again], key[again]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        order[open_places], starts[open_places] = group, first
        rank[group] = np.maximum.accumulate(np.where(first, open_places, 0))
        reach *= 2


def common_prefixes(text: np.ndarray, heads: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of the suffix array, the bytes that its suffix shares with
    the one before.

    The suffix one byte on shares one byte less at least, so each comparison
    starts where the last one ended.  All pieces are walked side by side.
    """
    n = len(text)
    ends = np.concatenate([heads[1:], [n]])
    end_of = np.repeat(ends, ends - heads)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int32)
    at, known = heads.copy(), np.zeros(len(heads), np.int64)
    while len(at):
        other = before[at]
        mine, theirs = at + known, other + known
        same = (other >= 0) & (mine < ends) & (theirs < end_of[other])
        same &= text[np.where(same, mine, 0)] == text[np.where(same, theirs, 0)]
        done = ~same
        shared[at[done]] = known[done]
        known += np.where(same, 1, -np.minimum(known, 1))
        at += done
        live = at < ends
        if not live.all():
            at, ends, known = at[live], ends[live], known[live]
    return shared[order]


def _least_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all SEED-byte strings, and for every window of ``length``
    bytes the least hash inside it."""
    base = 0x9E3779B97F4A7C15
    times = lambda p: np.uint64(pow(base, p, 2**64))
    h = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4):
        h = h[:-size] * times(size) + h[size:]
    h = h[:-16] * times(16) + h[8:-8] * times(8) + h[16:]
    least = h = mixed(h, 4)
    width, have = length - SEED + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return h, least


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one array of bytes, and where each starts."""
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _runs(length: int):
    """Windows that share their least hash, as (doc_id, start, windows, seed,
    twice).  Only where the hash occurs twice can two of them be equal."""

    def run(batches):
        for batch in batches:
            # Of copies in one batch, none but the smallest id can be the first.
            first = {}
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for i, mark in enumerate(hashlib.blake2b((t.as_py() or "").encode(), digest_size=16).digest() for t in texts):
                if mark not in first or ids[i] < ids[first[mark]]:
                    first[mark] = i
            for part in slices([batch.take(pa.array(sorted(first.values())))], most=1 << 18):
                data, starts = _joined(part)
                if len(data) < length:
                    continue
                hashes, least = _least_hashes(data, length)
                place = np.arange(len(least))
                doc = np.searchsorted(starts, place, side="right") - 1
                whole = place + length <= starts[doc + 1]
                head = whole & np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])
                # Long runs, as of one character, are cut into pieces of bounded length.
                head |= whole & (place % PIECE_WINDOWS == 0)
                at = np.flatnonzero(head)
                if not len(at):
                    continue
                count = np.add.reduceat(whole.astype(np.int64), at)
                inside = count + length - SEED
                upto = np.cumsum(inside) - inside
                hits = hashes[np.arange(inside.sum()) + np.repeat(at - upto, inside)] == np.repeat(least[at], inside)
                twice = np.add.reduceat(hits.astype(np.int32), upto) > 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc[at])), pa.array((at - starts[doc[at]]).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(least[at].view(np.int64)), pa.array(twice)],
                    names=["doc_id", "start", "windows", "seed", "twice"])

    return run


def _pieces(length: int):
    def run(batches):
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            runs = batch.column("runs").to_pylist()
            rows = [(i, r, text[r["start"]:r["start"] + r["windows"] + length - 1])
                    for i, (text, rs) in enumerate(zip(texts, runs, strict=True)) for r in rs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([i for i, _, _ in rows], pa.int64())),
                 pa.array([r["start"] for _, r, _ in rows], pa.int32()),
                 pa.array([r["windows"] for _, r, _ in rows], pa.int32()),
                 pa.array([r["shard"] for _, r, _ in rows], pa.int64()),
                 pa.array([r["seed"] for _, r, _ in rows], pa.int64()),
                 pa.array([r["twice"] for _, r, _ in rows], pa.bool_()),
                 pa.array([r["spread"] for _, r, _ in rows], pa.bool_()),
                 pa.array([p for _, _, p in rows], pa.binary())],
                names=["doc_id", "start", "windows", "shard", "seed", "twice", "spread", "piece"])

    return run


def _fingerprints(text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of the ``length`` bytes from each position."""
    a = np.zeros(len(at), np.uint64)
    b = np.ones(len(at), np.uint64)
    for i in range(length):
        a = a * np.uint64(0x9E3779B97F4A7C15) + text[at + i]
        b = b * np.uint64(0xC2B2AE3D27D4EB4F) + text[at + i]
    return mixed(a, 10).view(np.int64), mixed(b, 11).view(np.int64)


FOUND = "doc_id long, start int, windows int, one long, two long"


def _shard(length: int):
    """Windows of a shard that start earlier too, as stretches with null
    fingerprints, and the first windows of spread pieces, with theirs."""

    def run(table: pa.Table) -> pa.Table:
        # Equal pieces meet here as a whole: the first stands for all of them.
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        first = {}
        every = table.column("piece").to_pylist()
        stands = np.array([first.setdefault(p, i) for i, p in enumerate(every)], np.int64)
        lone = stands == np.arange(len(stands))
        doc, start, windows = (table.column(c).to_numpy() for c in ("doc_id", "start", "windows"))
        # One that repeats a row of the same place is no copy of it.
        copy = ~lone & ((doc != doc[stands]) | (start != start[stands]))
        copies = doc[copy], start[copy], windows[copy]
        # A piece can share windows with others of its seed only, or with itself.
        table = table.filter(pa.array(lone))
        _, seed, held = np.unique(table.column("seed").to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array((held[seed] > 1) | table.column("twice").to_numpy()
                                      | table.column("spread").to_numpy()))
        pieces = table.column("piece").to_pylist()
        text = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum([0, *map(len, pieces)])
        order = suffix_array(text, starts[:-1])
        shared = common_prefixes(text, starts[:-1], order)
        piece = np.repeat(np.arange(len(pieces)), np.diff(starts))
        # Windows are suffixes with the whole length left in their piece.
        whole = np.arange(len(text)) + length <= starts[piece + 1]
        group = np.cumsum(shared < length)
        keep = whole[order]
        at, group = order[keep], group[keep]
        docs, offsets = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        doc, start = docs[piece[at]], offsets[piece[at]] + at - starts[piece[at]]
        by = np.lexsort((start, doc, group))
        at, group, doc, start = at[by], group[by], doc[by], start[by]
        later = np.concatenate([[False], group[1:] == group[:-1]])
        # A window is in one piece only, so equal places are repeated rows.
        later[1:] &= (doc[1:] != doc[:-1]) | (start[1:] != start[:-1]) | later[:-1]
        spread = table.column("spread").to_numpy()[piece[at]] & ~later
        one, two = _fingerprints(text, at[spread], length)
        d, s, w = stretches(doc[later], start[later])
        d, s, w = (np.concatenate(x) for x in zip((d, s, w), copies, strict=True))
        none = pa.nulls(len(d), pa.int64())
        cat = lambda a, b, t: pa.chunked_array([pa.array(a, t), pa.array(b, t)])
        return pa.table({
            "doc_id": cat(d, doc[spread], pa.int64()), "start": cat(s, start[spread], pa.int32()),
            "windows": cat(w, np.ones(spread.sum(), np.int32), pa.int32()),
            "one": pa.chunked_array([none, pa.array(one)]), "two": pa.chunked_array([none, pa.array(two)])})

    return run


def stretches(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive window starts, as (doc, first start, count)."""
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    head = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])[:len(doc)])
    last = np.concatenate([head[1:], [len(doc)]]).astype(np.int64) - 1
    return doc[head], start[head], (start[last] - start[head] + 1).astype(np.int32) if len(head) else head


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    """Of the windows that shards have left, those that another shard has earlier."""
    frame = frame.sort_values(["one", "two", "doc_id", "start"], ignore_index=True)
    one, two = frame["one"].to_numpy(), frame["two"].to_numpy()
    code = np.cumsum(np.concatenate([[0], (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))
    first = np.searchsorted(code, code, side="left")
    later = first != np.arange(len(frame))
    d, s, w = stretches(frame["doc_id"].to_numpy()[later], frame["start"].to_numpy()[later])
    return pd.DataFrame({"doc_id": d, "start": s, "windows": w})


def _cut(length: int):
    """Drop the repeated stretches of each text and describe what is left."""

    def run(batches):
        for batch in slices(batches):
            out = []
            for doc, text, runs, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs", "copy")), strict=True):
                data = (text or "").encode()
                spans = []
                if copy and len(data) >= length:
                    spans = [[0, len(data)]]
                else:
                    for r in sorted(runs or (), key=lambda r: r["start"]):
                        a, b = r["start"], r["start"] + r["windows"] + length - 1
                        if spans and a <= spans[-1][1]:
                            spans[-1][1] = max(b, spans[-1][1])
                        else:
                            spans.append([a, b])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((doc, len(data), len(data) - len(kept), len(spans), kept))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.int64()) for c in columns[1:4]), pa.array(columns[4], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Returns doc_id, n_bytes, n_removed, n_spans (separate stretches removed) and
    kept, the remaining bytes, which may cut a character of several bytes.  Null
    texts count as empty.  Rows that repeat an id and a text are one document and
    get one result each.  Ids are whole numbers and not null.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = staged(rows.mapInArrow(_runs(length), "doc_id long, start int, windows int, seed long, twice boolean"), "runs")
    marks = rows.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    firsts = marks.groupBy("sha").agg(F.min("doc_id").alias("first"))
    copies = staged(marks.join(firsts, "sha").where("doc_id > first").select("doc_id").distinct(), "copies")
    common = runs.groupBy("seed").agg(F.count("*").alias("n"), F.max("twice").alias("any")).where("n > 1 or any").drop("any")
    spread = F.ceil(F.col("n") / SHARD_PIECES)
    met = staged(runs.join(common, "seed").select(
        "doc_id", "start", "windows", "seed", "twice", (spread > 1).alias("spread"),
        F.xxhash64("seed", F.pmod(F.xxhash64("doc_id"), spread)).alias("shard"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "seed", "twice", "spread", "shard")).alias("runs"))
        .join(copies, "doc_id", "left_anti"), "runs")
    total = met.agg(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda a, r: a + r["windows"] + length))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    pieces = rows.join(met, "doc_id").mapInArrow(
        _pieces(length), "doc_id long, start int, windows int, shard long, seed long, twice boolean, spread boolean, piece binary")
    found = staged(pieces.withColumn("shard", F.pmod("shard", F.lit(shards))).groupBy("shard")
                   .applyInArrow(_shard(length), FOUND), "repeats")
    left = found.where("one is not null")
    merges = max(1, math.ceil(left.count() / MERGE_ROWS))
    merged = left.groupBy(F.pmod("one", F.lit(merges)).alias("part")).applyInPandas(
        _merge, "doc_id long, start int, windows int")
    repeats = (found.where("one is null").select("doc_id", "start", "windows").unionByName(merged)
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    known = repeats.join(copies.withColumn("copy", F.lit(True)), "doc_id", "full")
    return rows.join(known, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
