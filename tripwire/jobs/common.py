"""Shared loading of rule sets for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.functions import network
from tripwire.plans import rulelog
from tripwire.sources.tables import read_alert_log, read_rule_log, table_path

_INGESTED = {}


def ingested(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated rule commands (memoized per session and log path: the log is
    small and validation analyzes every expression on the driver)."""
    network.register(spark)
    key = (id(spark), table_path(base_dir, "rule_log"))
    cached = _INGESTED.get(key)
    if cached is None or cached.sparkSession is not spark:
        cached = rulelog.ingest(read_rule_log(spark, base_dir)).cache()
        _INGESTED[key] = cached
    return cached


def active_rules(spark: SparkSession, base_dir: str) -> list:
    return rulelog.collect_rules(rulelog.active(ingested(spark, base_dir)))


def versioned_rules(spark: SparkSession, base_dir: str) -> list:
    """Every accepted version with its arrival-time range."""
    return rulelog.collect_rules(rulelog.version_ranges(ingested(spark, base_dir)))


def alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_alert_log(spark, base_dir)
