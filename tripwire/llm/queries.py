"""The operators applied to whole standard tables.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm import (exact_dedup, lm, mixing, neardup, pieces, quality, repeats, secrets, topk, toxicity, training,
                          urls)
from tripwire.session import kept_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "documents").select("doc_id", "text")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best others by inner product for every twentieth vector, all in
    steps of 1/64.  Vectors with null or non-finite components are left out."""
    x = F.col("embedding")
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = table(spark, base_dir, "embeddings").where(sound).select(
        F.col("vec_id").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * 64)).alias("vector"))
    return topk.top_k(vectors.where("id % 20 = 0"), vectors, 20)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    vocabulary = pieces.read_vocabulary(pieces.default_vocabulary())
    return pieces.decode(pieces.encode(documents(spark, base_dir), vocabulary), vocabulary)


def curriculum(sources: DataFrame) -> DataFrame:
    """Schedules of weight 5, 2, 1, 5, ... in the order of the sources' names.
    The heavy sources fade out during the run and the light ones come in."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    weight = F.when(place == 1, 5.0).when(place == 2, 2.0).otherwise(1.0)
    tilt = F.when(place == 1, -0.5).when(place == 2, 0.0).otherwise(0.5)
    point = lambda t, w: F.struct(F.lit(t).alias("t"), w.alias("w"))
    return sources.withColumn("schedule", F.array(point(0.0, weight * (1 - tilt)), point(1.0, weight * (1 + tilt))))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix by the curriculum takes from each document, and at
    which points of the training run."""
    docs = table(spark, base_dir, "documents")
    plan = mixing.mix(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), curriculum)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return neardup.near_duplicates(documents(spark, base_dir))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes seen before."""
    left = repeats.remove_repeats(documents(spark, base_dir), 100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of identical texts, of which the latest stays."""
    return exact_dedup.exact_groups(documents(spark, base_dir))


def _listed(found: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_findings(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each kind, and where.  Texts that an
    earlier run has entered in the ledger are not scanned again; by default it lies
    in the session's shared folder."""
    found = secrets.scan(documents(spark, base_dir), ledger or kept_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    base = F.filter("found", lambda f: f["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def _judged(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document.  A third of all ids is held out of training."""
    docs, held_out = documents(spark, base_dir), training.fold("doc_id", 3) == 1
    model = quality.fit(docs, table(spark, base_dir, "labels").where(~held_out))
    return _judged(docs, quality.score(F.col("text"), model), held_out)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document's words are, given those around them."""
    docs = documents(spark, base_dir)
    return lm.score(docs, lm.fit(docs))


def toxicity_model(spark: SparkSession, base_dir: str):
    """The classifier, trained on the documents of ``base_dir`` with labels
    whose ids are not held out: four fifths."""
    labels = table(spark, base_dir, "labels").where(training.fold("doc_id", 5) != 0)
    return toxicity.fit(documents(spark, base_dir), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document.  A fifth of all ids is held out of training."""
    score = toxicity.score(F.col("text"), toxicity_model(spark, base_dir))
    return _judged(documents(spark, base_dir), score, training.fold("doc_id", 5) == 0)


# Which parts of the web are crawled whatever their addresses look like.
URL_RULES = [
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = table(spark, base_dir, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES, urls.fit(urls.examples(spark))).select(
        "page_id", "host", "path", "rule", "verdict", "score")
