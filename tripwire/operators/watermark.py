"""The shared event-time watermark, computed in batch.

The watermark an alert sees is the highest event time of windowed matches of
all *earlier* alerts (by arrival sequence) minus the allowed delay and one
millisecond.  It is one running maximum over the whole stream, shared by all
rules and keys.

A running maximum over arrival order must not become one unpartitioned
window.  Rows are cut into fixed-width blocks of arrival sequence; each block
contributes its maximum to a small table (one row per block, bounded by the
sequence range over the block width), whose exclusive prefix maximum is joined
back -- AQE broadcasts it when its measured size is small and falls back to a
shuffle join otherwise -- and a window partitioned by block finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.schemas import DEFAULT_DELAY_MS

# Arrival-sequence values per block of the running maximum.
DEFAULT_BLOCK_WIDTH = 1 << 20


def with_watermark(df: DataFrame, t: str, seq: str, delay_ms: int = DEFAULT_DELAY_MS,
                   out: str = "wm", block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``out`` = max ``t`` over rows with a smaller ``seq`` minus
    ``delay_ms + 1``; NULL when there is none.  Rows with NULL ``t`` take part
    as readers but never raise it."""
    blocked = df.withColumn("_blk", F.floor(F.col(seq) / F.lit(block_width)).cast("bigint"))
    block_max = blocked.groupBy("_blk").agg(F.max(t).alias("_bmax"))
    prior = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("_blk", F.max("_bmax").over(prior).alias("_before"))
    inside = (Window.partitionBy("_blk").orderBy(seq)
              .rangeBetween(Window.unboundedPreceding, -1))
    return (blocked.join(prefix, "_blk", "left")
            .withColumn(out, F.greatest(F.col("_before"), F.max(t).over(inside)) - F.lit(delay_ms + 1))
            .drop("_blk", "_before"))


def group_prefix_max(df: DataFrame, groups, order: str, value: str, out: str,
                     inclusive: bool = False,
                     block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``out`` = max ``value`` over the rows of the same ``groups`` whose
    ``order`` is smaller (or equal, with ``inclusive``).

    Like :func:`with_watermark`, rows are cut into fixed-width blocks of
    ``order`` so that no task holds a whole group: each block contributes its
    maximum to a small per-group table (one row per block), whose exclusive
    prefix is joined back, and a window partitioned by group and block
    finishes the job.  Group columns may be NULL (NULL is its own group).
    """
    groups = list(groups)
    blocked = df.withColumn("_pblk", F.floor(F.col(order) / F.lit(block_width)).cast("bigint"))
    per_block = blocked.groupBy(*groups, "_pblk").agg(F.max(value).alias("_pmax"))
    prior = Window.partitionBy(*groups).orderBy("_pblk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*[F.col(g).alias(f"_pg{i}") for i, g in enumerate(groups)],
                              F.col("_pblk").alias("_pb"),
                              F.max("_pmax").over(prior).alias("_pbefore"))
    cond = blocked["_pblk"] == prefix["_pb"]
    for i, g in enumerate(groups):
        cond = cond & blocked[g].eqNullSafe(prefix[f"_pg{i}"])
    joined = blocked.join(prefix, cond, "left").drop("_pb", *[f"_pg{i}" for i in range(len(groups))])
    upper = 0 if inclusive else -1
    inside = (Window.partitionBy(*groups, "_pblk").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, upper))
    return (joined.withColumn(out, F.greatest(F.col("_pbefore"), F.max(value).over(inside)))
            .drop("_pblk", "_pbefore"))


def latest_before(df: DataFrame, groups, order, value: str, out: str, block_width: int = 6 * 3600 * 1000) -> DataFrame:
    """Add ``out`` = the non-null ``value`` of the nearest earlier row of the same
    ``groups``, where rows follow each other by the columns ``order``; NULL when there
    is none.  ``value`` is a struct that begins with the columns of ``order``.

    A busy group is cut into blocks of ``block_width`` of the first column, as in
    :func:`group_prefix_max`."""
    groups = list(groups)
    blocked = df.withColumn("_blk", F.floor(F.col(order[0]) / F.lit(block_width)).cast("bigint"))
    prior = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocked.groupBy(*groups, "_blk").agg(F.max(value).alias("_last")).select(
        *(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)), F.col("_blk").alias("_b"), F.max("_last").over(prior).alias("_earlier"))
    same = blocked["_blk"] == prefix["_b"]
    for i, g in enumerate(groups):
        same = same & blocked[g].eqNullSafe(prefix[f"_g{i}"])
    inside = Window.partitionBy(*groups, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocked.join(prefix, same, "left").withColumn(out, F.coalesce(F.max(value).over(inside), F.col("_earlier")))
    return joined.drop("_blk", "_b", "_earlier", *(f"_g{i}" for i in range(len(groups))))
