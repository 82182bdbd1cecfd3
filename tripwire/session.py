"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def kept_dir(spark: SparkSession, name: str) -> str:
    """A folder of that name under the cluster's shared checkpoint folder: the same
    one on every call, for what later runs build on.

    The checkpoint folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a session that names none, such as a local run, gets a
    temporary folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="tripwire-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "tripwire", name)


def working_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder beside those of :func:`kept_dir`.  Jobs that cut lineage, stage
    streams or keep state write there."""
    return kept_dir(spark, f"{purpose}-{uuid.uuid4().hex[:12]}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back, so that
    neither a second reader nor a lost executor repeats the work above it."""
    path = working_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def null_on_error(spark: SparkSession):
    """Build expressions so that a value they cannot handle gives NULL.

    Under ANSI rules a single text that is no number would fail a pass over all
    alerts and rules.  Expressions keep the setting they were built with.  Whole
    numbers still wrap around; see :mod:`tripwire.functions.tolerant`."""
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def compile_in_parts(spark: SparkSession) -> None:
    """Have Spark split generated code that is too long for the JVM to compile.

    The JVM only interprets methods above 8,000 bytes of bytecode, and the
    expressions of a hundred rules make one of them.  The setting stays, as it is read
    when a query runs."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job assumes: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark
