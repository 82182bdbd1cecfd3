"""Mixing sources to target weights along a training curriculum.

Each source has a schedule: its weight at chosen moments of the training run,
from 0 (start) to 1 (end), linear in between.  The integral of the schedule
sets how many words the source gives in all.  A word's place in the source's
own shuffled order is a demand for words, and the moment at which the
integrated schedule reaches that demand is the word's training position.
Sorting all documents by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.texts import spare

#: Each source's rows are dealt to this many parts to add up sizes in parallel.
PARTS = 4096

#: What separates words: space and the ASCII controls from tab to return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def segments(schedule: Column) -> Column:
    """An array of (t, w) points as straight pieces, each with the area
    under the schedule before it."""
    pieces = F.transform(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        lambda i: F.struct(schedule[i - 1]["t"].alias("t0"), schedule[i]["t"].alias("t1"),
                           schedule[i - 1]["w"].alias("w0"), schedule[i]["w"].alias("w1")))
    area = lambda s: (s["t1"] - s["t0"]) * (s["w0"] + s["w1"]) / 2
    return F.transform(pieces, lambda s, i: s.withField(
        "before", F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda a, p: a + area(p))))


def integral(schedule: Column) -> Column:
    """Area under a schedule from 0 to 1."""
    return F.aggregate(segments(schedule), F.lit(0.0),
                       lambda a, s: a + (s["t1"] - s["t0"]) * (s["w0"] + s["w1"]) / 2)


def moment(pieces: Column, area: Column) -> Column:
    """The moment at which the integrated schedule reaches ``area``."""
    s = F.element_at(F.filter(pieces, lambda p: (p["before"] <= area) & (p["t1"] > p["t0"])), -1)
    rest, slope = area - s["before"], (s["w1"] - s["w0"]) / (s["t1"] - s["t0"])
    # The root of slope/2 x^2 + w0 x = rest in the form that also holds for slope 0.
    root = F.sqrt(F.greatest(s["w0"] * s["w0"] + 2 * slope * rest, F.lit(0.0)))
    step = F.when(rest <= 0, 0.0).otherwise(2 * rest / (s["w0"] + root))
    return F.least(s["t0"] + step, s["t1"])


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to a table of source, source_size and weight: all words
    shared by weight, none above ``most_repeats`` times its source; what that
    cuts off goes to the others by weight.  The table has a row per source."""
    cap = F.when(F.col("weight") > 0, F.col("source_size") * float(most_repeats)).otherwise(0.0)
    w = sources.withColumn("cap", cap)
    everything = Window.partitionBy()
    order = Window.orderBy(F.coalesce(F.try_divide("cap", "weight"), F.lit(0.0)), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    # Sources reach their cap in the order of cap / weight, so the level at
    # which words are dealt out is that of the first source that stays below.
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    w = (w.withColumn("total", F.sum("source_size").over(everything))
         .withColumn("level", F.try_divide(left, F.sum("weight").over(after)))
         .withColumn("free", F.col("level") * F.col("weight") < F.col("cap"))
         .withColumn("rank", F.row_number().over(order))
         .withColumn("dealt", F.min(F.when(F.col("free"), F.struct("rank", "level"))).over(everything)))
    target = F.least(F.col("cap"), F.coalesce(F.col("dealt.level") * F.col("weight"), F.col("cap")))
    return w.select(*sources.columns, target.cast("double").alias("target"))


def mix(sized: DataFrame, schedules, most_repeats: int = 3, seed: int = 7) -> DataFrame:
    """Plan a training mix.

    ``sized`` has doc_id, source and size (words).  ``schedules`` is a function
    that adds ``schedule``, an array of (t, w) points from t = 0 to t = 1, to a
    table of source and source_size.  Returns a row per document: doc_id,
    size, source, source_size, target, taken (words that the mix takes,
    repeats counted) and positions, the training position of each copy taken.

    A source above its size repeats its documents, each as often as the others
    give or take one.  A document at the edge is taken whole if its middle word
    is still asked for, so a source misses its target by half a document at
    most.  Null sources form one source.  Empty documents go along with their
    source.  Equal inputs give equal results.
    """
    placed = sized.select("doc_id", "source", "size", F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    placed = placed.withColumn("part", F.pmod("draw", F.lit(PARTS)))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sources = schedules(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    sources = source_targets(sources.withColumn("weight", integral(F.col("schedule"))), most_repeats)
    sources = sources.withColumn("pieces", segments(F.col("schedule")))
    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part_size").over(upto), F.lit(0)))
    named = lambda t, n: t.withColumnRenamed("source", n)
    starts = named(starts, "_source").join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source", "part_size")
    within = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("upto", F.sum("size").over(within))
    starts = starts.withColumnRenamed("source", "_source").withColumnRenamed("part", "_part")
    docs = placed.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    middle = F.col("start") + F.col("upto") - F.col("size") / 2
    demands = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda c: middle + c * F.col("source_size")),
        lambda x: x < F.col("target"))
    docs = docs.withColumn("demands", demands)
    positions = F.transform("demands", lambda x: moment(F.col("pieces"), F.try_divide(x, F.col("target")) * F.col("weight")))
    return docs.select("doc_id", "size", "source", "source_size", "target",
                       (F.size("demands") * F.col("size")).cast("long").alias("taken"),
                       positions.alias("positions"))


def in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents that a plan takes, one row per copy, range-sorted by
    training position.  Rows that share doc_id and source, or have no doc_id and
    share the source, follow one of their plans."""
    key, source, position = (spare(docs, c) for c in ("_id", "_source", "_position"))
    copies = plan.dropDuplicates(["doc_id", "source"]).select(
        F.col("doc_id").alias(key), F.col("source").alias(source), F.explode("positions").alias(position))
    rows = docs.join(copies, docs["doc_id"].eqNullSafe(F.col(key)) & docs["source"].eqNullSafe(F.col(source)))
    return rows.repartitionByRange(position, key).sortWithinPartitions(position, key).select(*docs.columns)
