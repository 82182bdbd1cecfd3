"""Reviews of the rule set and of what it found."""

from __future__ import annotations

from dataclasses import replace
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire import engine, session
from tripwire.jobs import streams
from tripwire.jobs.common import active_rules, alerts, versioned_rules
from tripwire.operators.differences import corrections
from tripwire.operators.fanout import rule_sets
from tripwire.operators.watermark import group_prefix_max
from tripwire.plans.rulelog import Rule

# Starts of results are compared within six hours first, then across.
INCIDENT_BLOCK_MS = 6 * 3600 * 1000


def overlaps(sets: DataFrame) -> DataFrame:
    """Pairs of rules that match the same alerts, from :func:`rule_sets`."""
    # The sets are few, whatever the number of alerts; pairs are made from them.
    sets = session.staged(sets, "rule-sets")
    matches = sets.select(F.explode("rules").alias("rule"), "alerts").groupBy("rule").agg(F.sum("alerts").alias("n"))
    pairs = F.flatten(F.transform("rules", lambda a: F.transform(
        F.filter("rules", lambda b: b > a), lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b")))))
    shared = sets.select(F.explode(pairs).alias("p"), "alerts").groupBy("p.rule_a", "p.rule_b").agg(
        F.sum("alerts").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(matches.select(F.col("rule").alias(f"rule_{side}"), F.col("n").alias(f"matches_{side}")), f"rule_{side}")
    union = F.col("matches_a") + F.col("matches_b") - F.col("shared")
    return shared.select("rule_a", "rule_b", "matches_a", "matches_b", "shared", (F.col("shared") / union).alias("jaccard"))


def rule_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of active rules that match the same alerts, to merge duplicates and
    retire rules that another one covers."""
    return overlaps(rule_sets(alerts(spark, base_dir), active_rules(spark, base_dir)))


def compare_definitions(frame: DataFrame, pairs: Sequence[tuple[Rule, Rule]]) -> DataFrame:
    """Each (new, previous) pair of definitions tried on all alerts of ``frame``:
    alerts that both match, only one of them, and the results that each gives."""
    spark = frame.sparkSession
    # Every definition is a rule of its own for this run, named by its version.
    tried = {r.version: replace(r, rule_id=r.version, from_ms=None, to_ms=None) for pair in pairs for r in pair}
    sets = session.staged(rule_sets(frame, list(tried.values())), "rule-sets")
    results = dict(map(tuple, engine.evaluate(frame, list(tried.values())).groupBy("rule_id").count().collect()))
    has = lambda r: F.array_contains("rules", r.version)
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("alerts"))), F.lit(0)).cast("long")
    rows = [F.struct(
        F.lit(new.rule_id).alias("rule_id"), F.lit(new.version).cast("long").alias("version"),
        F.lit(old.version).cast("long").alias("previous_version"), count(has(new) & has(old)).alias("kept"),
        count(has(new) & ~has(old)).alias("gained"), count(has(old) & ~has(new)).alias("lost"),
        F.lit(results.get(new.version, 0)).cast("long").alias("results"),
        F.lit(results.get(old.version, 0)).cast("long").alias("previous_results")) for new, old in pairs]
    if not rows:
        return spark.createDataFrame([], "rule_id int, version long, previous_version long, kept long, gained long, "
                                         "lost long, results long, previous_results long")
    return sets.agg(F.array(*rows).alias("r")).select(F.inline("r"))


def rule_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every replaced rule, what its new definition gains and loses against the
    one before it, over the whole alert history."""
    adds = {}
    for r in versioned_rules(spark, base_dir):  # In the order of their versions.
        adds.setdefault(r.rule_id, []).append(r)
    pairs = [(new, old) for versions in adds.values() for old, new in zip(versions, versions[1:])]
    return compare_definitions(alerts(spark, base_dir), pairs)


def unseen_by(rule: Rule, versions: Sequence[Rule], arrival: str = "recv_ts") -> Rule:
    """``rule``, restricted to alerts that none of its ``versions`` matched while in
    force: one predicate, so that no second pass and no join is needed."""
    text = f"({rule.filter})"
    for v in versions:
        live = f"({v.filter})"
        if v.from_ms is not None:
            live += f" AND unix_millis({arrival}) >= {v.from_ms}"
        if v.to_ms is not None:
            live += f" AND unix_millis({arrival}) < {v.to_ms}"
        text += f" AND NOT coalesce({live}, false)"
    return replace(rule, filter=text)


def retro_hunt(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active rules over the alerts that arrived before them: only what their
    ids had not already matched live forms results."""
    versions = versioned_rules(spark, base_dir)
    hunting = [unseen_by(r, [v for v in versions if v.rule_id == r.rule_id]) for r in active_rules(spark, base_dir)]
    return engine.evaluate(alerts(spark, base_dir), hunting)


def incidents(results: DataFrame, block_ms: int = INCIDENT_BLOCK_MS) -> DataFrame:
    """Merge results of one key whose spans share an instant, directly or through
    others: key, start_ms, end_ms, results, matches and rule_ids.

    A result starts an incident if it begins after all that started before it have
    ended.  These running maxima are taken in blocks of time, so that a busy key is
    not one task."""
    spans = session.staged(results.select("key", "rule_id", "start_ms", "end_ms", "match_count"), "spans")
    after = group_prefix_max(spans, ["key"], "start_ms", "end_ms", "_ended", block_width=block_ms)
    opens = F.when(F.col("_ended").isNull() | (F.col("start_ms") > F.col("_ended")), F.col("start_ms"))
    joined = group_prefix_max(after.withColumn("_opens", opens), ["key"], "start_ms", "_opens", "_incident",
                              inclusive=True, block_width=block_ms)
    return joined.groupBy("key", F.col("_incident").alias("start_ms")).agg(
        F.max("end_ms").alias("end_ms"), F.count("*").alias("results"), F.sum("match_count").alias("matches"),
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"))


def source_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping results of all rules about one source address as incidents, so
    that analysts open one case instead of many."""
    by_source = [r for r in active_rules(spark, base_dir) if r.key == "src_ip"]
    return incidents(engine.evaluate(alerts(spark, base_dir), by_source).where("key is not null")) \
        .withColumnRenamed("key", "src_ip")


def detection_corrections(spark: SparkSession, base_dir: str, slices: int = streams.DEFAULT_SLICES) -> DataFrame:
    """Which published live results to retract and which to add after a full
    backfill, because the live job dropped late alerts.  Results of windowless rules
    are never late, so only windowed rules run."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed]
    live = streams.replayed(spark, base_dir, rules, slices=slices)
    closed = F.col("end_ms") <= F.lit(live.watermark())
    return corrections(live.results(), engine.evaluate(alerts(spark, base_dir), rules).where(closed)).select(
        "rule_id", "opener_seq", "op", "version", "key", "start_ms", "end_ms", "match_count", "data")
