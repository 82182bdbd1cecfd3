"""Exact deduplication by an extendible-hash index kept in shared files.

Every text has a 64-bit key.  A directory over the leading bits of the keys
names the bucket that owns each key range: it doubles until no slot holds more
keys than a bucket may, and sibling slots that fit together share one bucket.
Texts go to the task that owns their bucket.  It compares them whole, chains
different texts that have one key, and writes the bucket to Parquet files;
documents are then looked up in their buckets.

A text that a large share of all rows repeats is counted where it is read, and
costs its bucket one row per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.texts import staged

#: Keys that a bucket may hold.  Buckets of very large tables hold more, so that
#: there are about ``BUCKETS`` at most and every task can have the directory.
BUCKET_KEYS, BUCKETS = 10_000, 1 << 15

#: A text with more than this share of all rows is counted before it moves.
COMMON = 1 / (1 << 16)


def _slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """The directory (slot, bucket, local_depth) over the distinct values of
    ``keys.key``, and its depth.  It has one row per slot in use."""
    depth = 0
    keys = keys.distinct()
    while True:
        slots = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.count("*").alias("n"))
        fullest = slots.agg(F.max("n")).first()[0] or 0
        if fullest <= bucket_keys or depth >= 40:
            break
        # Doubling once per pass would read the keys for every bit; the
        # fullest slot tells how many doublings it needs at least.
        depth += max(1, (fullest // bucket_keys).bit_length())
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    levels = levels.withColumn("prefix", F.expr(f"shiftrightunsigned(slot, {depth} - level)"))
    levels = levels.withColumn("held", F.sum("n").over(Window.partitionBy("level", "prefix")))
    fits = (F.col("held") <= bucket_keys) | (F.col("level") == depth)
    best = levels.where(fits).groupBy("slot").agg(F.min(F.struct("level", "prefix")).alias("b"))
    return best.select("slot", F.col("b.level").alias("local_depth"),
                       F.expr(f"shiftleft(b.prefix, {depth} - b.level)").alias("bucket")), depth


def in_buckets(rows: DataFrame, slots: DataFrame, depth: int) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory gives their ``key``."""
    return rows.withColumn("slot", _slot(F.col("key"), depth)).join(
        F.broadcast(slots.select("slot", "bucket")), "slot").drop("slot")


def build_index(rows: DataFrame, common: DataFrame) -> DataFrame:
    """One entry per distinct text of ``rows`` (bucket, key, id, text): bucket, key,
    place in the key's chain, SHA-256, the largest id that has the text, and how
    many rows have it.  ``common`` has the keys of texts that very many rows repeat."""
    common = F.broadcast(common)
    text = ["bucket", "key", "text"]
    counted = rows.join(common, "key", "left_semi").groupBy(*text).agg(F.max("id").alias("id"), F.count("*").alias("n"))
    single = rows.join(common, "key", "left_anti").select(*text, "id", F.lit(1).cast("long").alias("n"))
    # One exchange brings a bucket to its owner; comparing and chaining need no other.
    entries = single.unionByName(counted).repartition("bucket").groupBy(*text).agg(
        F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    entries = entries.select("bucket", "key", F.sha2("text", 256).alias("sha256"), "keep_id", "group_size")
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("sha256"))
    return staged(entries.withColumn("chain", chain), "hash-index")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Every row's group of identical texts: ``doc_id``, ``keep_id`` (the
    group's largest id), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty.  Rows that repeat an id and a text are all
    marked kept if that id is the largest.  Rows with a null id never stay
    beside another row; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    copies = staged(rows.groupBy("key").agg(F.count("*").alias("n")), "hash-keys")
    distinct, total = copies.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    slots, depth = directory(copies.select("key"), max(bucket_keys, distinct // BUCKETS))
    slots = staged(slots, "hash-directory")
    rows = in_buckets(rows, slots, depth)
    index = build_index(rows, copies.where(F.col("n") > max(1, total * COMMON)).select("key"))
    found = rows.select(F.col("id").alias("doc_id"), "bucket", "key", F.sha2("text", 256).alias("sha256")).join(
        index, ["bucket", "key", "sha256"])
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("sha256").alias("text_sha256"))
