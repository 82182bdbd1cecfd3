"""The scheduled run over archived messages: land, quarantine, detect, and write
every result and reject table.

A run writes its six tables to a folder of its own and then commits them together
by one line in the manifest.  Readers follow the newest line, so they see all tables
of one run or none.  A run that fails before its commit changes nothing, and a
repeated run replaces what readers see instead of adding to it.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire import engine, session
from tripwire.jobs.common import active_rules, ingested
from tripwire.jobs.messages import skipped_table
from tripwire.jobs.rules import RULE_SET_COLUMNS
from tripwire.operators.fanout import fanout
from tripwire.plans import rulelog
from tripwire.sources import messages as msg
from tripwire.sources.tables import read_alert_messages

OUTPUTS = ("landed", "quarantined", "rule_set", "skipped_rules", "time_rejects", "results")


def run(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Process the message table and the rule log of ``base_dir`` and commit the six
    tables under ``out_dir``."""
    folder = os.path.join(out_dir, "runs", uuid.uuid4().hex)
    path = {name: os.path.join(folder, name) for name in OUTPUTS}
    msg.write_landing(read_alert_messages(spark, base_dir), path["landed"], path["quarantined"])
    events = spark.read.parquet(path["landed"]).drop("topic", "partition", "offset", "msg_key")

    rulelog.active(ingested(spark, base_dir)).select(*RULE_SET_COLUMNS).write.parquet(path["rule_set"])
    runnable, skipped = rulelog.validate_rules(spark, active_rules(spark, base_dir), events.schema)
    skipped_table(spark, skipped).write.parquet(path["skipped_rules"])

    untimed = fanout(events, [r for r in runnable if r.windowed], ["ingest_seq"]).where("t is null")
    untimed.select("rule_id", "version", "ingest_seq", "key").write.parquet(path["time_rejects"])
    engine.evaluate(events, runnable, seq="ingest_seq", arrival="msg_ts").write.parquet(path["results"])

    manifest = os.path.join(out_dir, "manifest")
    spark.createDataFrame([(time.time_ns(), folder)], "committed long, folder string").coalesce(1).write.mode(
        "append").parquet(manifest)


def read(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the last committed run, by name."""
    last = spark.read.parquet(os.path.join(out_dir, "manifest")).agg(F.max_by("folder", "committed")).first()[0]
    return {name: spark.read.parquet(os.path.join(last, name)) for name in OUTPUTS}


def ledger(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per output and rule.  Landed and quarantined messages belong to no rule
    and are counted even where there are none."""
    counts = []
    for name, table in tables.items():
        of_rule = name not in ("landed", "quarantined")
        grouped = table.groupBy("rule_id") if of_rule else table.groupBy()
        counted = grouped.agg(F.count("*").alias("row_count"))
        rule = F.col("rule_id") if of_rule else F.lit(None).cast("int")
        counts.append(counted.select(F.lit(name).alias("output"), rule.alias("rule_id"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def nightly_detection_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run over both whole tables, and a ledger of what it left."""
    out = session.working_dir(spark, "nightly")
    run(spark, base_dir, out)
    return ledger(read(spark, out))
