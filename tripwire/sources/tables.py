"""Batch readers for the three standard tables.

Every reader takes the folder holding the tables and reads Parquet with a
declared schema, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession

from tripwire.schemas import ALERT_LOG_SCHEMA, ALERT_MESSAGES_SCHEMA, RULE_LOG_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


# Input size from which a table has a split for each core without help.
SPLIT_BYTES = 128 << 20

# Input that a task gets where a table is spread: several times that in memory.
SPREAD_BYTES = 16 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (a small file with one row group) over all of them, before
    CPU-heavy per-row work.  Larger inputs get more partitions, so that a task
    does not read more.  Inputs that already split into many partitions are left
    as they are, and so are streaming inputs."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    # The planner's estimate starts no job, unlike counting the partitions of a
    # plan with shuffles in it.
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size < cores * SPLIT_BYTES:
        return df.repartition(cores * max(1, math.ceil(size / SPREAD_BYTES / cores)))
    return df


def read_alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_LOG_SCHEMA).parquet(table_path(base_dir, "alert_log"))


def read_alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_MESSAGES_SCHEMA).parquet(table_path(base_dir, "alert_messages"))


def read_rule_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(RULE_LOG_SCHEMA).parquet(table_path(base_dir, "rule_log"))
