"""Detection jobs: the active rule set run over the whole alert log."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire import engine
from tripwire.jobs.common import active_rules, alerts, ingested, versioned_rules
from tripwire.operators.anchored import gap_segments
from tripwire.operators.fanout import fanout, with_windowed_time
from tripwire.operators.watermark import with_watermark
from tripwire.plans import rulelog
from tripwire.schemas import DEFAULT_DELAY_MS
from tripwire.session import staged


def rule_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (alert, active rule) whose filter is true."""
    return fanout(alerts(spark, base_dir), active_rules(spark, base_dir), keep=["arrival_seq"]) \
        .select("arrival_seq", "rule_id", "version", "key", "windowed")


def rule_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active rule: matches, the path they take and windowed matches
    without an event time.  Those never reach a window and are written to a
    reject table."""
    found = staged(fanout(alerts(spark, base_dir), active_rules(spark, base_dir), keep=["arrival_seq"]), "matches")
    staged(untimed(found), "time-rejects")
    hits = found.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("windowed") & F.col("t").isNull()).alias("no_time"))
    catalog = rulelog.active(ingested(spark, base_dir)).select(
        "rule_id", "version",
        F.when(F.col("window_minutes").isNotNull(), F.lit("window")).otherwise(F.lit("alert"))
        .alias("path"))
    return (catalog.join(hits, "rule_id", "left")
            .select("rule_id", "version", "path",
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("no_time", F.lit(0)).cast("bigint").alias("no_time")))


def untimed(matches: DataFrame) -> DataFrame:
    """Windowed matches whose time field is NULL: no window can hold them."""
    return matches.where(F.col("windowed") & F.col("t").isNull()).select("rule_id", "version", "arrival_seq", "key")


def time_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed matches of the active rules without an event time."""
    return untimed(fanout(alerts(spark, base_dir), active_rules(spark, base_dir), keep=["arrival_seq"]))


def passthrough_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every match of a windowless active rule, with the whole alert as data."""
    return engine.passthrough_matches(alerts(spark, base_dir), active_rules(spark, base_dir)) \
        .select("rule_id", F.col("opener_seq").alias("arrival_seq"), "key", "start_ms", "end_ms",
                "data")


def dynamic_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each windowed match's event time read from its rule's time field."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed]
    return fanout(alerts(spark, base_dir), rules, keep=["arrival_seq"]) \
        .select("rule_id", "arrival_seq", F.col("t").alias("event_ms"))


def bounded_watermark(spark: SparkSession, base_dir: str,
                      delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """The shared watermark each alert with a timed windowed match sees."""
    rules = active_rules(spark, base_dir)
    timed = with_windowed_time(alerts(spark, base_dir), rules, ["arrival_seq"]) \
        .where(F.col("_t").isNotNull())
    return with_watermark(timed, "_t", "arrival_seq", delay_ms, out="watermark_ms") \
        .select("arrival_seq", "watermark_ms")


def backfill(spark: SparkSession, base_dir: str, mode: str = "event_time") -> DataFrame:
    """All active rules over the whole alert log; see :func:`engine.evaluate`."""
    return engine.evaluate(alerts(spark, base_dir), active_rules(spark, base_dir), mode)


def alert_rule_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """One uniform result row per closed window or windowless match."""
    return backfill(spark, base_dir)


def alert_rule_backfill_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The backfill with windows formed in arrival order, as the original
    streaming engine forms them; open windows come back with closed false."""
    return backfill(spark, base_dir, "arrival").select(
        "rule_id", "version", "key", "opener_seq", "start_ms", "end_ms", "fire_ms", "closed",
        "match_count", "data")


def alert_rule_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay every alert against the rule versions in force on its arrival;
    windows keep the version that opened them."""
    return engine.evaluate(alerts(spark, base_dir), versioned_rules(spark, base_dir),
                           as_of=True)


def _assigned(spark: SparkSession, base_dir: str, rules: list, mode: str = "event_time",
              as_of: bool = False, extra=()) -> DataFrame:
    matches = engine.windowed_matches(alerts(spark, base_dir), rules, as_of=as_of, extra=extra)
    return engine.assigned_matches(staged(matches.where(F.col("t").isNotNull()), "matches"), mode=mode)


def window_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timed windowed match with the window it belongs to."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed]
    return _assigned(spark, base_dir, rules).select("rule_id", "arrival_seq", "opener_seq",
                                                    "start_ms")


def window_measures(spark: SparkSession, base_dir: str,
                    rule_id: Optional[int] = None) -> DataFrame:
    """Windows of one rule with its declared measures (default: the lowest
    active rule id that declares measures)."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed and r.measures]
    if rule_id is None:
        chosen = rules[:1]
    else:
        chosen = [r for r in rules if r.rule_id == rule_id]
    return engine.evaluate(alerts(spark, base_dir), chosen).select(
        "rule_id", "key", "opener_seq", "start_ms", "end_ms", "data")


def window_fire_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each window of the active rules falls due."""
    windowed = [r for r in active_rules(spark, base_dir) if r.windowed]
    return engine.evaluate(alerts(spark, base_dir), windowed).select(
        "rule_id", "opener_seq", (F.col("end_ms") - F.col("start_ms")).alias("length_ms"),
        "end_ms", (F.floor(F.col("end_ms") / 1000).cast("bigint") * 1000).alias("fire_ms"))


def rule_state_sizing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active windowed rule: keys, windows, the largest window and the
    key with most matches -- to size state and spot hot keys."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed]
    windows = engine.evaluate(alerts(spark, base_dir), rules)
    per_key = windows.groupBy("rule_id", "key").agg(F.sum("match_count").alias("_n"),
                                                   F.count(F.lit(1)).alias("_w"),
                                                   F.max("match_count").alias("_mx"))
    # Most matches first, then the smallest key text, NULL key last: one
    # aggregation that combines map-side, however many keys a rule has.
    order = F.struct((-F.col("_n")).alias("n"), F.col("key").isNull().alias("k0"),
                     F.col("key").alias("k"))
    sizes = per_key.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.sum("_w").alias("windows"),
        F.max("_mx").alias("max_window_matches"), F.min_by("key", order).alias("top_key"))
    catalog = rulelog.active(ingested(spark, base_dir)).where(
        F.col("window_minutes").isNotNull()).select("rule_id")
    return (catalog.join(sizes, "rule_id", "left")
            .select("rule_id", F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
                    F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
                    F.col("max_window_matches").cast("bigint"), "top_key"))


def legacy_key(rule_id, key):
    """The original engine's emitted key: the key (or the text null) followed
    by the rule id twice."""
    rid = rule_id.cast("string")
    return F.concat(F.coalesce(key, F.lit("null")), rid, rid)


def rule_scoped_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each backfill result with its legacy emitted key."""
    return backfill(spark, base_dir).select(
        "rule_id", "opener_seq", legacy_key(F.col("rule_id"), F.col("key")).alias("legacy_key"))


def legacy_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy keys produced by more than one (rule, key) pair."""
    res = backfill(spark, base_dir).select(
        "rule_id", "key", legacy_key(F.col("rule_id"), F.col("key")).alias("legacy_key"))
    pairs = res.groupBy("legacy_key", "rule_id", "key").agg(F.count(F.lit(1)).alias("results"))
    per_text = Window.partitionBy("legacy_key")
    return (pairs.withColumn("_pairs", F.count(F.lit(1)).over(per_text))
            .where(F.col("_pairs") >= 2)
            .select("legacy_key", "rule_id", "key", "results"))


def wire_value(results: DataFrame, scoped_key: bool = False) -> DataFrame:
    """Results in the original wire format: a JSON object with ruleId, key,
    startTime, endTime and data (nested).  With ``scoped_key`` the key is the
    original engine's, which ends in the rule id."""
    key = legacy_key(F.col("rule_id"), F.col("key")) if scoped_key else F.col("key")
    payload = F.struct(F.col("rule_id").alias("ruleId"), key.alias("key"),
                       F.col("start_ms").alias("startTime"), F.col("end_ms").alias("endTime"),
                       F.parse_json("data").alias("data"))
    return results.select("rule_id", "opener_seq",
                          F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def result_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill results encoded for the results topic."""
    return wire_value(backfill(spark, base_dir))


def publish(encoded: DataFrame, fmt: str, path: Optional[str] = None, **options) -> None:
    """Append unkeyed messages (``value``) to a sink: ``kafka`` with a topic
    option in production, or a file format and folder."""
    writer = encoded.select("value").write.format(fmt).options(**options).mode("append")
    if path is None:
        writer.save()
    else:
        writer.save(path)


def rule_asof_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert matched against the rule versions in force on arrival."""
    frame = alerts(spark, base_dir)
    frame = frame.withColumn("_arrival_ms", engine.arrival_millis(frame, "recv_ts"))
    return fanout(frame, versioned_rules(spark, base_dir), keep=["arrival_seq"],
                  arrival_ms="_arrival_ms").select("arrival_seq", "rule_id", "version", "key")


def rule_version_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts each accepted version matched while in force (0 when none)."""
    hits = rule_asof_match(spark, base_dir).groupBy("rule_id", "version").agg(
        F.count(F.lit(1)).alias("matches"))
    versions = rulelog.version_ranges(ingested(spark, base_dir)).select("rule_id", "version")
    return (versions.join(hits, ["rule_id", "version"], "left")
            .select("rule_id", "version", F.coalesce("matches", F.lit(0)).cast("bigint")
                    .alias("matches")))


def window_rule_pinning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows that took matches under a version other than their opener's."""
    rules = [r for r in versioned_rules(spark, base_dir) if r.windowed]
    assigned = _assigned(spark, base_dir, rules, as_of=True)
    per_window = assigned.groupBy("rule_id", "opener_seq", "opener_version", "start_ms", "end_ms") \
        .agg(F.max("version").alias("newest_version"),
             F.count_if(F.col("version") != F.col("opener_version")).alias("pinned_matches"))
    return (per_window.where(F.col("pinned_matches") > 0)
            .select("rule_id", "opener_seq", F.col("opener_version").alias("version"),
                    "newest_version", (F.col("end_ms") - F.col("start_ms")).alias("length_ms"),
                    "pinned_matches"))


def late_match_report(spark: SparkSession, base_dir: str,
                      delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Matches the arrival-mode engine folds into a window although they are
    behind the watermark or before the window's start."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed]
    assigned = _assigned(spark, base_dir, rules, mode="arrival")
    joined = assigned.where(F.col("arrival_seq") != F.col("opener_seq"))
    late = joined.where((F.col("t") < F.col("start_ms")) | (F.col("t") <= F.col("wm")))
    return late.select("rule_id", "arrival_seq", "opener_seq",
                       (F.col("wm") - F.col("t")).alias("lag_ms"),
                       (F.col("t") < F.col("start_ms")).alias("before_start"))


def multi_rule_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four rules of different shapes in one pass over the alerts."""
    M = rulelog.Measure
    pack = [
        rulelog.Rule(1, 1, "src_ip", "severity >= 5 AND action = 'allow'"),
        rulelog.Rule(2, 1, "src_ip", "equipment = 'waf-edge'", 3, "event_ms",
                     (M("count", "count", "1", "rule_name = 'brute force'"),)),
        rulelog.Rule(3, 1, "dst_ip", "rule_name = 'sql injection'", 360, "event_ms",
                     (M("n", "count", "1"), M("sum_sev", "sum", "severity"),
                      M("worst", "max", "severity"))),
        rulelog.Rule(4, 1, "dst_ip", "array_contains(tags, 'known-bad')", 30, "event_ms",
                     (M("hits", "count", "1"),)),
    ]
    return engine.evaluate(alerts(spark, base_dir), pack).select(
        "rule_id", "key", "opener_seq", "start_ms", "end_ms", "match_count", "data")


def top_windows(windows: DataFrame, k: int = 10, spread: int = 64) -> DataFrame:
    """The ``k`` largest windows per rule (most matches, then earliest
    opener), ranked.  Two phases keep a rule with millions of windows from
    being sorted in one task: a top-k within ``spread`` sub-groups of each
    rule, then a top-k over those few candidates."""
    order = [F.desc("match_count"), F.asc("opener_seq")]
    salted = windows.withColumn("_part", F.pmod(F.xxhash64("opener_seq"), F.lit(spread)))
    local = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy("rule_id", "_part").orderBy(*order))).where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("rule_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).drop("_part", "_r")


def window_burst_rank(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per active windowed rule, its ten largest windows: where to look first."""
    windowed = [r for r in active_rules(spark, base_dir) if r.windowed]
    windows = engine.evaluate(alerts(spark, base_dir), windowed)
    return top_windows(windows, k).select("rule_id", "rank", "key", "opener_seq", "start_ms",
                                          "end_ms", "match_count", "data")


def hot_key_runs(spark: SparkSession, base_dir: str, min_matches: int = 100) -> DataFrame:
    """Per active windowed rule and key with at least ``min_matches``
    matches: how many independent runs (cut at gaps of at least the window
    length) its matches form, and the largest run: how long a source keeps
    going without a pause."""
    rules = [r for r in active_rules(spark, base_dir) if r.windowed]
    matches = engine.windowed_matches(alerts(spark, base_dir), rules).where(F.col("t").isNotNull())
    per_run = gap_segments(matches, engine.max_length_sql(rules), counted=True)
    return (per_run.groupBy("rule_id", "key")
            .agg(F.sum("_n").alias("matches"), F.count(F.lit(1)).alias("runs"),
                 F.max("_n").alias("largest_run"))
            .where(F.col("matches") >= min_matches))
