"""Window scans of one key in many tasks.

Which match opens a window depends on the window before it, so a key that never
pauses looks like the work of one task.  Its sorted matches are cut into blocks
instead.  All that a block needs to know of those before it is when the window that
enters it closes, and all that it passes on is the window that leaves it.  Each block
therefore lists, for every closing time of an entering window, the window that
leaves; runs of times with the same answer are one entry.  Following the lists from
block to block gives each block its entering window, and blocks are then scanned
side by side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.session import staged

# Matches in a block of a hot key.
BLOCK_ROWS = 250_000

# What is known of a window: its opener's sequence and version, start, end, close.
WINDOW = ("seq", "version", "start", "end", "close")
ENTERING = [f"_in_{c}" for c in WINDOW]

# Stands for the watermark before the first match.
BEFORE_ALL = -(1 << 62)


def leaving_windows(v: np.ndarray, thr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(upto, opener): if the first window opened in a block of matches sorted by
    ``v`` is opened at the first ``v`` of at least x, then the last one is opened by
    ``opener[i]`` for the first i with ``upto[i] >= x``."""
    at = np.arange(len(v))
    following = np.searchsorted(v, thr, side="left")
    last = np.where(following < len(v), following, at)
    while True:
        further = last[last]
        if np.array_equal(further, last):
            break
        last = further
    ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
    return v[ends], last[ends]


def _block_list(table: pa.Table) -> pa.Table:
    """The list of leaving windows of one block, as one row."""
    table = table.sort_by([("_v", "ascending"), ("_at", "ascending")])
    col = {c: table.column(c).to_numpy() for c in ("_v", "_thr", "_t", "_length", "_seq", "_version")}
    upto, opener = leaving_windows(col["_v"], col["_thr"])
    start = col["_t"][opener]
    lists = (upto, col["_seq"][opener], col["_version"][opener], start, start + col["_length"][opener], col["_thr"][opener])
    return pa.table({"_r": table.column("_r")[:1], "_k": table.column("_k")[:1], "_b": table.column("_b")[:1],
                     **{c: pa.array([x.tolist()], pa.list_(pa.int64())) for c, x in zip(("upto", *WINDOW), lists)}})


def _follow(frames):
    """Each block's entering window, from lists sorted by key and block."""
    group = window = None
    for f in frames:
        out = []
        for row in f.itertuples(index=False):
            if group != (row._0, row._1):
                group, window = (row._0, row._1), None
            out.append((row._0, row._1, row._2, *(window or [None] * len(WINDOW))))
            i = 0 if window is None else int(np.searchsorted(row.upto, window[-1]))
            if i < len(row.upto):
                window = [int(getattr(row, c)[i]) for c in WINDOW]
        frame = pd.DataFrame(out, columns=["_r", "_k", "_b", *ENTERING], dtype=object)
        yield frame.astype({"_r": "int32", "_b": "int32", **{c: "Int64" for c in ENTERING}})


def in_blocks(rows: DataFrame, names: dict[str, str], order: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (of hot keys) with their block in ``_blk`` and its entering window in
    the ``ENTERING`` columns, null where none is open.

    ``names`` are those of :func:`tripwire.operators.anchored.assign_batches`;
    matches of a key follow each other by the columns v and ``order``."""
    keys = [names["rule_id"], names["key"]]
    v = F.coalesce(F.col(names["v"]), F.lit(BEFORE_ALL))
    count = max(1, math.ceil(rows.count() / block_rows))
    # Stored, as the same cuts must hold for the lists and for the scan.
    cut = staged(rows.repartitionByRange(count, *keys, v, order).withColumn("_blk", F.spark_partition_id()), "blocks")
    as_long = lambda c, out: F.col(names[c]).cast("long").alias(out)
    lists = cut.select(F.col(keys[0]).alias("_r"), F.col(keys[1]).alias("_k"), F.col("_blk").alias("_b"),
                       v.alias("_v"), F.col(order).cast("long").alias("_at"), as_long("thr", "_thr"), as_long("t", "_t"),
                       as_long("length", "_length"), as_long("seq", "_seq"), as_long("version", "_version"))
    kinds = "_r int, _k string, _b int"
    lists = lists.groupBy("_r", "_k", "_b").applyInArrow(
        _block_list, ", ".join([kinds, *(f"{c} array<long>" for c in ("upto", *WINDOW))]))
    entering = lists.repartition("_r", "_k").sortWithinPartitions("_r", "_k", "_b").mapInPandas(
        _follow, ", ".join([kinds, *(f"{c} long" for c in ENTERING)]))
    same = (F.col(keys[0]) == F.col("_r")) & F.col(keys[1]).eqNullSafe(F.col("_k")) & (F.col("_blk") == F.col("_b"))
    return cut.join(staged(entering, "entering"), same).drop("_r", "_k", "_b")
