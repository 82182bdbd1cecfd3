"""Anchored windows: fixed-length windows that open on a key's first match.

Per group (rule, key) with matches sorted by a *sort value* ``v``, the first
match opens a window with a *threshold* ``thr``; the window keeps every later
match whose ``v`` is below the threshold, and the first match at or above it
opens the next window.

* event-time mode: ``v = t`` and ``thr = t + length`` (sorted by time, then
  arrival sequence);
* arrival mode: ``v`` is the shared watermark each match saw on arrival and
  ``thr = max(end div 1000 * 1000, watermark + 1)`` (sorted by arrival).

Neither fixed-grid nor gap-based windows give these rows: each start depends
on the previous window, so the assignment is a scan.  It runs as one pass over
hash-partitioned, sorted data (``mapInArrow``): per Arrow batch the next
opener of every row is found with a vectorized binary search, and Python only
steps from one window opener to the next.  State carried between batches is a
single open window, so memory stays bounded however large a group is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from typing import Optional

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.operators.blocks import BLOCK_ROWS, ENTERING, in_blocks

# Columns appended to every assigned match.
ASSIGNED_FIELDS = [
    T.StructField("opener_seq", T.LongType()),
    T.StructField("opener_version", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("close_ms", T.LongType()),
]


def _np(col, dtype=np.int64):
    return np.asarray(col.to_numpy(zero_copy_only=False), dtype=dtype)


def _same_group(rid: np.ndarray, key: pa.Array) -> np.ndarray:
    """same[i] tells whether row i+1 is in the group of row i."""
    n = len(rid)
    if n < 2:
        return np.zeros(0, dtype=bool)
    k0 = key.slice(0, n - 1)
    k1 = key.slice(1)
    eq = pc.fill_null(pc.equal(k0, k1), False)
    both_null = pc.and_(pc.is_null(k0), pc.is_null(k1))
    same_key = _np(pc.or_(eq, both_null), bool)
    return (rid[1:] == rid[:-1]) & same_key


def assign_batches(batches, names, due_at=False):
    """The scan: append opener, start, end and close to every row.

    ``names`` maps roles to column names: rule_id, key, v, thr, t, length,
    seq, version.  Rows must arrive grouped by (rule_id, key) and sorted by
    ``v`` within a group.  Unless ``due_at`` is False, also append ``_due``:
    whether the row's window closes at or before ``due_at`` (never when it
    is None).  Computing it here keeps changing thresholds out of generated
    code, so repeated runs reuse compiled stages.

    Rows may have a block in ``_blk``: blocks of a key are scanned apart, each from
    the window that enters it (see :mod:`tripwire.operators.blocks`).
    """
    carry = None  # (group, (opener_seq, opener_version, start, end, close))
    for rb in batches:
        n = rb.num_rows
        if n == 0:
            empty = [pa.array([], pa.int64()) for _ in ASSIGNED_FIELDS]
            names_out = rb.schema.names + [f.name for f in ASSIGNED_FIELDS]
            if due_at is not False:
                empty.append(pa.array([], pa.bool_()))
                names_out.append("_due")
            yield pa.RecordBatch.from_arrays(list(rb.columns) + empty, names=names_out)
            continue
        rid = _np(rb.column(names["rule_id"]), np.int64)
        key = rb.column(names["key"])
        v_arr = rb.column(names["v"])
        thr = _np(rb.column(names["thr"]))
        t = _np(rb.column(names["t"]))
        length = _np(rb.column(names["length"]))
        seq = _np(rb.column(names["seq"]))
        ver = _np(rb.column(names["version"]))

        if v_arr.null_count:
            valid = _np(pc.fill_null(v_arr, 0))
            mask = _np(pc.is_null(v_arr), bool)
            floor = min(valid[~mask].min() if (~mask).any() else 0, thr.min()) - 1
            v = np.where(mask, floor, valid)
        else:
            v = _np(v_arr)

        same = _same_group(rid, key)
        inside = np.zeros((len(ENTERING), n), np.int64)  # The window that enters each row's group.
        entered = np.zeros(n, bool)
        block = None
        if "_blk" in rb.schema.names:
            block = _np(pc.fill_null(rb.column("_blk"), -1))
            same &= block[1:] == block[:-1]
            inside = np.array([_np(pc.fill_null(rb.column(c), 0)) for c in ENTERING])
            entered = _np(pc.is_valid(rb.column(ENTERING[0])), bool)
        group = lambda i: (int(rid[i]), key[i].as_py(), None if block is None else int(block[i]))
        new_group = np.ones(n, dtype=bool)
        new_group[1:] = ~same
        starts = np.flatnonzero(new_group)
        gid = np.cumsum(new_group) - 1

        # Give every group its own disjoint stretch of the number line, so one
        # binary search over the whole batch never leaves a group.  Values are
        # replaced by their ranks, which stay small however large times are.
        values, ranks = np.unique(np.concatenate((v, thr)), return_inverse=True)
        offset = gid * (len(values) + 1)
        nxt = np.searchsorted(ranks[:n] + offset, ranks[n:] + offset, side="left")

        ends = np.append(starts[1:], n)
        if carry is not None and carry[0] == group(0):
            inside[:, :ends[0]] = np.array(carry[1])[:, None]
            entered[:ends[0]] = True
        # Where the first window of a group opens that another one enters.
        first = {int(a): int(a + np.searchsorted(v[a:b], inside[-1, a])) for a, b in zip(starts, ends) if entered[a]}

        is_opener = np.zeros(n, dtype=bool)
        i = 0
        while i < n:
            opens = first.get(i, i)
            if opens > i:
                # The entering window takes the rows before; it may take them all.
                first.pop(i)
                i = opens
                if i in ends:
                    continue
            is_opener[i] = True
            i = int(nxt[i])

        idx = np.maximum.accumulate(np.where(is_opener, np.arange(n), -1))
        carried = idx < starts[gid]
        j = np.where(carried, 0, idx)
        opened = (seq[j], ver[j], t[j], t[j] + length[j], thr[j])
        opener_seq, opener_ver, start, end, close = (np.where(carried, old, new) for old, new in zip(inside, opened))
        carry = (group(n - 1), [int(x[-1]) for x in (opener_seq, opener_ver, start, end, close)])
        extra = [pa.array(a, pa.int64()) for a in (opener_seq, opener_ver, start, end, close)]
        extra_names = [f.name for f in ASSIGNED_FIELDS]
        if due_at is not False:
            extra.append(pa.array(close <= due_at if due_at is not None else np.zeros(n, bool)))
            extra_names.append("_due")
        yield pa.RecordBatch.from_arrays(list(rb.columns) + extra,
                                         names=rb.schema.names + extra_names)


def group_order(rule_id: str, key: str) -> Column:
    """A number that sorts rows by rule and then by a hash of the key.  With it first,
    most comparisons of a sort by rule and key end at a number."""
    low = F.hash(key).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(F.col(rule_id).cast("long"), 32).bitwiseOR(low)


def gap_segments(matches: DataFrame, max_length_sql: str, *, rule_id: str = "rule_id",
                 key: str = "key", t: str = "t", counted: bool = False) -> DataFrame:
    """Add ``_seg``: the start time of the run of matches a match belongs to,
    where runs of a (rule, key) are cut at gaps of at least the rule's longest
    window length.  A match after such a gap always opens a window, so runs
    are independent and a hot key's runs can be scanned by different tasks.

    Only bucket minima can follow such a gap (two matches in one bucket of
    that width are closer than it), so boundaries come from a per (rule, key,
    bucket) min/max table that combines map-side; its per-key size is bounded
    by the key's time span over the window length, not by its row count.

    If ``counted``, return one row per run instead, with its matches in ``_n``: a
    bucket lies in one run, so that the matches themselves need not be shuffled.
    """
    with_b = (matches.withColumn("_lmax", F.expr(max_length_sql))
              .withColumn("_b", F.floor(F.col(t) / F.col("_lmax")).cast("bigint")))
    buckets = with_b.groupBy(rule_id, key, "_b").agg(
        F.min(t).alias("_bmin"), F.max(t).alias("_bmax"), F.max("_lmax").alias("_lm"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(rule_id, key).orderBy("_b")
    prev_b = F.lag("_b").over(w)
    prev_max = F.lag("_bmax").over(w)
    boundary = prev_b.isNull() | (prev_b < F.col("_b") - 1) | (F.col("_bmin") - prev_max >= F.col("_lm"))
    marked = buckets.withColumn("_start", F.when(boundary, F.col("_bmin")))
    runs = marked.select(
        F.col(rule_id).alias("_r"), F.col(key).alias("_k"), F.col("_b").alias("_bb"),
        F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_seg"), "_n")
    if counted:
        return runs.groupBy(F.col("_r").alias(rule_id), F.col("_k").alias(key), "_seg").agg(F.sum("_n").alias("_n"))
    cond = ((with_b[rule_id] == runs["_r"]) & with_b[key].eqNullSafe(runs["_k"]) &
            (with_b["_b"] == runs["_bb"]))
    return with_b.join(runs, cond, "inner").drop("_r", "_k", "_bb", "_b", "_lmax", "_n")


# A (rule, key) with at least this many matches is cut into blocks before the
# scan; lighter groups are scanned whole.
HOT_GROUP_ROWS = 100_000


def hot_groups(matches: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """(``_hrule``, ``_hkey``): every rule and key with at least ``hot_rows``
    matches, counted with map-side combining."""
    return (matches.groupBy(F.col("rule_id").alias("_hrule"), F.col("key").alias("_hkey"))
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= hot_rows).drop("_n"))


def split_hot_groups(matches: DataFrame, hot: DataFrame, names: dict, order: str, block_rows: int) -> DataFrame:
    """Cut the groups in ``hot`` (see :func:`hot_groups`) into blocks."""
    in_hot = (F.col(names["rule_id"]) == F.col("_hrule")) & F.col(names["key"]).eqNullSafe(F.col("_hkey"))
    light = matches.join(hot, in_hot, "left_anti")
    return in_blocks(matches.join(hot, in_hot, "left_semi"), names, order, block_rows).unionByName(
        light, allowMissingColumns=True)


def assign_windows(matches: DataFrame, mode: str = "event_time", *, rule_id: str = "rule_id",
                   key: str = "key", t: str = "t", seq: str = "seq", length: str = "length_ms",
                   version: str = "version", wm: str = "wm",
                   max_length_sql: Optional[str] = None, hot: Optional[DataFrame] = None,
                   due_at=False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Assign every match to its anchored window.

    ``matches`` holds one row per (rule, alert) match with a non-null time
    ``t``.  Returns the same rows plus ``opener_seq``, ``opener_version``,
    ``start_ms``, ``end_ms`` (opener time plus the opener's length) and
    ``close_ms`` (``end_ms`` in event-time mode, the firing threshold in
    arrival mode, where ``wm`` holds each match's watermark).

    The scan's shuffle is one hash exchange on (rule_id, key); a window never
    spans partitions, so the aggregation after it combines per window
    map-side.  In event-time mode, ``max_length_sql`` (the longest window
    length of each row's rule, as SQL) lets keys be cut at gaps of at least
    that length and their runs spread over tasks.  The groups in ``hot`` are cut
    into blocks of ``block_rows`` matches, whether they pause or not; this reads
    ``matches`` several times.  Results are the same either way.
    """
    if mode == "event_time":
        prepared = matches.withColumn("_v", F.col(t)).withColumn("_thr", F.col(t) + F.col(length))
        order = [rule_id, key, t, seq]
    elif mode == "arrival":
        fire = F.floor((F.col(t) + F.col(length)) / 1000).cast("bigint") * 1000
        prepared = (matches.withColumn("_v", F.col(wm))
                    .withColumn("_thr", F.greatest(fire, F.col(wm) + 1)))
        order = [rule_id, key, seq]
    else:
        raise ValueError(f"unknown window mode {mode!r}")
    names = {"rule_id": rule_id, "key": key, "v": "_v", "thr": "_thr", "t": t, "length": length,
             "seq": seq, "version": version}
    spread = [rule_id, key]
    if hot is not None:
        prepared = split_hot_groups(prepared, hot, names, seq, block_rows)
        spread.append("_blk")
        order.insert(2, "_blk")
    elif mode == "event_time" and max_length_sql is not None:
        prepared = gap_segments(prepared, max_length_sql, rule_id=rule_id, key=key, t=t)
        spread.append("_seg")
    added = ASSIGNED_FIELDS + ([T.StructField("_due", T.BooleanType())] if due_at is not False else [])
    out_schema = T.StructType(prepared.schema.fields + added)
    # Most comparisons of the sort then end at a number instead of a rule's many keys.
    arranged = prepared.repartition(*spread).withColumn("_group", group_order(rule_id, key)).sortWithinPartitions("_group", *order)
    arranged = arranged.drop("_group")
    assigned = arranged.mapInArrow(lambda it: assign_batches(it, names, due_at), out_schema)
    return assigned.drop("_v", "_thr", "_seg", "_blk", *ENTERING)
