"""Turns the ``documents`` table into a tokenized training corpus.

Each stage works on all that the one before has kept, and is written before the
next one starts.  ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import exact_dedup, mixing, neardup, pieces, queries, toxicity
from tripwire.llm.texts import spare, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely toxic than not.  Without labels every score is
    one half, and all documents stay."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.where(toxicity.score(F.col("text"), model) <= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with identical texts, and one of rows that
    repeat id and text.  Rows without an id stay."""
    groups = exact_dedup.exact_groups(docs)
    again = groups.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"), F.first("kept").alias("kept"))
    key, hashed, stays = (spare(docs, c) for c in ("_id", "_sha", "_kept"))
    again = again.where("doc_id is not null and (n > 1 or not kept)").select(
        F.col("doc_id").alias(key), F.col("text_sha256").alias(hashed), F.col("kept").alias(stays))
    sha = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    same = (docs["doc_id"] == F.col(key)) & (sha == F.col(hashed))
    rest = docs.join(again, same, "left_anti")
    # Rows that repeat an id and a text of which one is to stay.
    once = docs.join(again.where(F.col(stays)), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates."""
    classes, key = neardup.near_duplicates(docs), spare(docs, "_id")
    dropped = classes.where("class_id < doc_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col(key), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources have their weights, in the
    order of training."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.in_training_order(docs, mixing.mix(sized, queries.curriculum))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = pieces.read_vocabulary(pieces.default_vocabulary())
    return pieces.decode(pieces.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
