"""Jobs over the raw alert messages: verdicts, decoding, landing, rules."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire import engine
from tripwire.jobs.common import active_rules
from tripwire.operators.fanout import fanout
from tripwire.plans.rulelog import validate_rules
from tripwire.session import staged, working_dir
from tripwire.sources import messages as msg
from tripwire.sources.tables import read_alert_messages

def malformed_record_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message with its verdict: accepted JSON object, or the
    reject reason."""
    return msg.verdicts(read_alert_messages(spark, base_dir)).select("ingest_seq", "accepted",
                                                                     "reason")


def json_event_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed alert columns decoded from every accepted message."""
    landed, _ = msg.land(read_alert_messages(spark, base_dir))
    return landed.select("ingest_seq", "event_ms", "src_ip", "dst_ip", "city", "rule_name",
                         "equipment", "severity", "dst_port", "user_name")


def message_quarantine_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic and reason, for monitoring producers."""
    _, quarantined = msg.land(read_alert_messages(spark, base_dir))
    return quarantined.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def alert_message_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed alert table landed from the messages; rejects go to a quarantine
    table beside it."""
    folder = working_dir(spark, "landing")
    landed, quarantine = os.path.join(folder, "landed"), os.path.join(folder, "quarantine")
    msg.write_landing(read_alert_messages(spark, base_dir), landed, quarantine)
    return spark.read.parquet(landed).select("ingest_seq", "topic", "msg_ts", "event_ms", "src_ip", "dst_ip", "city",
                         "rule_name", "equipment", "severity", "dst_port", "user_name")


def message_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded messages as events: ingest_seq orders arrivals, msg_ts times them."""
    landed, _ = msg.land(read_alert_messages(spark, base_dir))
    return landed.select("ingest_seq", "msg_ts", "event_ms", "src_ip", "dst_ip", "city",
                         "rule_name", "equipment", "severity", "dst_port", "user_name")


def message_rule_split(spark: SparkSession, base_dir: str) -> tuple:
    """(rules that can run on decoded messages, [(rule, reason)] skipped)."""
    events = message_events(spark, base_dir)
    return validate_rules(spark, active_rules(spark, base_dir), events.schema)


def skipped_table(spark: SparkSession, skipped: list) -> DataFrame:
    """Rules that cannot run on messages, with the reason."""
    return spark.createDataFrame([(r.rule_id, r.version, why) for r, why in skipped],
                                 "rule_id INT, version BIGINT, reason STRING")


def skipped_message_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active rules that need fields the messages lack, with the reason."""
    _, skipped = message_rule_split(spark, base_dir)
    return skipped_table(spark, skipped)


def message_rule_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active rules over the archive of decoded messages; rules needing
    fields the messages lack yield nothing and are written to a table of skipped
    rules with the reason."""
    runnable, skipped = message_rule_split(spark, base_dir)
    staged(skipped_table(spark, skipped), "skipped-rules")
    return engine.evaluate(message_events(spark, base_dir), runnable, seq="ingest_seq",
                           arrival="msg_ts")


def _ddl_of(variant_schema: str) -> str:
    """Spark DDL for a type printed by schema_of_variant_agg."""
    return (variant_schema.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING"))


def schemaless_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active rules on raw JSON messages without a declared schema: the
    top-level fields and their types are inferred from the messages by
    Spark (``schema_of_variant_agg``), each rule is validated against that,
    and the runnable ones are matched in one pass.

    Returns ingest_seq, rule_id, version, key and windowed per match.
    """
    judged = msg.verdicts(read_alert_messages(spark, base_dir)).where(F.col("accepted"))
    parsed = judged.select("ingest_seq", F.try_parse_json("value").alias("v"))
    inferred = parsed.agg(F.expr("schema_of_variant_agg(v)").alias("s")).first()["s"]
    fields = T._parse_datatype_string(_ddl_of(inferred)) if inferred else T.StructType([])
    events = parsed.select("ingest_seq", *[
        F.call_function("try_variant_get", F.col("v"), F.lit(f"$.{f.name}"),
                        F.lit(f.dataType.simpleString())).alias(f.name)
        for f in fields.fields if f.name != "ingest_seq"])
    runnable, _ = validate_rules(spark, active_rules(spark, base_dir), events.schema)
    return fanout(events, runnable, keep=["ingest_seq"]).select(
        "ingest_seq", "rule_id", "version", "key", "windowed")
