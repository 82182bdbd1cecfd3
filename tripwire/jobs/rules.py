"""Jobs over the rule log: decode, validate, upsert, versions, as-of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.jobs.common import ingested
from tripwire.plans import rulelog
from tripwire.sources.tables import read_rule_log

RULE_SET_COLUMNS = rulelog.DECODED_COLUMNS

# 2025-03-10 00:00 UTC, the default instant for rules_as_of.
DEFAULT_AS_OF_MS = 1741564800000


def rule_command_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of every rule command that is a JSON object, for audit."""
    return rulelog.command_columns(rulelog.decode_commands(read_rule_log(spark, base_dir)))


def rule_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every command with its accepted flag and first reject reason."""
    return ingested(spark, base_dir).select("seq", "rule_id", "type", "accepted", "reason")


def rule_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest accepted add per rule id; removes are ignored."""
    return rulelog.upsert(ingested(spark, base_dir)).select(*RULE_SET_COLUMNS)


def active_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule set in force after all commands."""
    return rulelog.active(ingested(spark, base_dir)).select(*RULE_SET_COLUMNS)


def rule_version_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-time range of every accepted version and what ended it."""
    return rulelog.version_ranges(ingested(spark, base_dir)).select(
        "rule_id", "version", "from_ms", "to_ms", "ended_by")


def rules_as_of(spark: SparkSession, base_dir: str, at_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The rule set in force at a chosen instant."""
    return rulelog.as_of(ingested(spark, base_dir), at_ms).select(*RULE_SET_COLUMNS)
