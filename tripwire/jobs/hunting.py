"""Findings that no single rule gives: what the rules miss, attacks in several
steps, and sensors whose clocks cost the live job good matches."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire import session
from tripwire.functions.tolerant import tolerant
from tripwire.jobs.common import active_rules, alerts
from tripwire.operators.fanout import fanout, spread
from tripwire.operators.watermark import group_prefix_max, latest_before
from tripwire.plans.rulelog import Rule
from tripwire.schemas import DEFAULT_DELAY_MS

# How an intrusion goes on: it scans, attacks, then calls out or sends data.
INTRUSION = (
    "rule_name = 'port scan'",
    "rule_name IN ('brute force', 'sql injection', 'xss attempt', 'path traversal', 'web shell upload')",
    "rule_name IN ('malware beacon', 'data exfiltration', 'dns tunnel')",
)
CHAIN_MINUTES = 3 * 24 * 60


def unmatched_signatures(frame: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pairs of equipment and rule_name, as stored, with alerts that none of ``rules``
    matches: all ``alerts`` of the pair, the ``unmatched`` ones and the last of these."""
    with session.null_on_error(frame.sparkSession):
        # In one array, so that what rules share is computed once an alert.
        hits = [F.coalesce(tolerant(frame.sparkSession, f"({r.filter})"), F.lit(False)) for r in rules]
        missed = ~F.array_contains(F.array(F.lit(False), *hits), True)
        judged = spread(frame).select("equipment", "rule_name", "recv_ts", missed.alias("missed"))
    return judged.groupBy("equipment", "rule_name").agg(
        F.count("*").alias("alerts"), F.count_if("missed").alias("unmatched"),
        F.max(F.when(F.col("missed"), F.col("recv_ts"))).alias("last_unmatched")).where("unmatched > 0")


def detection_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which appliance signatures raise alerts that no active rule matches."""
    return unmatched_signatures(alerts(spark, base_dir), active_rules(spark, base_dir))


def chains(frame: DataFrame, stages: Sequence[str] = INTRUSION, minutes: int = CHAIN_MINUTES) -> DataFrame:
    """Sources whose alerts pass through all ``stages`` (filters in SQL) in less than
    ``minutes``: src_ip, first_seq, start_ms, end_ms and alert_seqs in stage order.

    Each alert of the last stage is followed back to the latest alert of the stage
    before it, and so on; of chains from one first alert, the first to end stays.
    Alerts without source or time take no part."""
    is_stage = [F.coalesce(F.expr(f"({s})"), F.lit(False)) for s in stages]
    steps = frame.where(F.col("src_ip").isNotNull() & F.col("event_ms").isNotNull()).select(
        "src_ip", "event_ms", "arrival_seq", *(s.alias(f"_s{i}") for i, s in enumerate(is_stage)))
    steps = steps.where(" OR ".join(f"_s{i}" for i in range(len(stages))))
    me = F.array("arrival_seq")
    # What leads up to an alert: its place in time, the chain's start and all alerts.
    path = lambda start, seqs: F.struct("event_ms", "arrival_seq", start.alias("start_ms"), seqs.alias("seqs"))
    steps = steps.withColumn("_path", F.when(F.col("_s0"), path(F.col("event_ms"), me)))
    for i in range(1, len(stages)):
        # Stored, as the blocks and the rows in them are read apart.
        steps = latest_before(session.staged(steps, "steps"), ["src_ip"], ["event_ms", "arrival_seq"], "_path", "_before")
        led = F.col(f"_s{i}") & F.col("_before").isNotNull()
        steps = steps.withColumn("_path", F.when(led, path(F.col("_before.start_ms"), F.concat("_before.seqs", me)))).drop("_before")
    ended = steps.where(F.col("_path").isNotNull()).select("src_ip", "_path.*").where(
        F.col("event_ms") - F.col("start_ms") < minutes * 60_000)
    return ended.groupBy("src_ip", F.col("seqs")[0].alias("first_seq")).agg(
        F.min(F.struct("event_ms", "arrival_seq", "start_ms", "seqs")).alias("c")).select(
        "src_ip", "first_seq", "c.start_ms", F.col("c.event_ms").alias("end_ms"), F.col("c.seqs").alias("alert_seqs"))


def attack_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources that scan, then attack, then call out or send data."""
    return chains(alerts(spark, base_dir))


def losses_to_fast_clocks(frame: DataFrame, rules: Sequence[Rule], delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Alerts with a time later than their arrival for which the live job drops
    matches as late: arrival_seq, sensor, ahead_ms and ``lost``, the matches.

    A match is lost to such an alert if it would have been in time had the watermark
    followed the other alerts alone."""
    windowed = [r for r in rules if r.windowed]
    matches = fanout(frame, windowed, keep=["arrival_seq", "sensor", "recv_ts"]).where(F.col("t").isNotNull())
    # An alert has at most one match a rule.
    timed = matches.groupBy("arrival_seq", "sensor", "recv_ts").agg(
        F.max("t").alias("top"), F.collect_list("t").alias("times"))
    ahead = F.col("top") - F.unix_millis("recv_ts")
    timed = session.staged(timed.select(
        "arrival_seq", "times", F.when(ahead <= 0, F.col("top")).alias("sound"),
        F.struct("top", (-F.col("arrival_seq")).alias("back"), "sensor", ahead.alias("ahead_ms")).alias("lead")), "timed")
    seen = group_prefix_max(timed, [], "arrival_seq", "lead", "_lead")
    seen = group_prefix_max(seen, [], "arrival_seq", "sound", "_sound")
    late = lambda t, top: t <= top - F.lit(delay_ms + 1)
    lost = F.size(F.filter("times", lambda t: late(t, F.col("_lead.top")) & ~F.coalesce(late(t, F.col("_sound")), F.lit(False))))
    return seen.where(F.col("_lead").isNotNull()).select("_lead", lost.alias("lost")).where("lost > 0").groupBy("_lead").agg(
        F.sum("lost").alias("lost")).select(
        (-F.col("_lead.back")).alias("arrival_seq"), "_lead.sensor", "_lead.ahead_ms", "lost")


def fast_clock_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts whose clock ran ahead and made the live job drop good matches."""
    return losses_to_fast_clocks(alerts(spark, base_dir), active_rules(spark, base_dir))
