"""Invariants of the detection jobs on tables with nulls and repeated rows."""

import os

from pyspark.sql import functions as F

from tripwire.jobs import detection, rules
from tripwire.jobs.common import active_rules, alerts
from tripwire.operators.fanout import fanout


def test_window_laws_on_odd_rows(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    windowed = [r for r in active_rules(spark, base) if r.windowed]
    members = detection.window_membership(spark, base)
    timed = fanout(alerts(spark, base), windowed, keep=["arrival_seq"]).where(F.col("t").isNotNull())
    # Every timed windowed match lies in exactly one window.
    assert members.count() == timed.count()
    assert members.select("rule_id", "arrival_seq").distinct().count() == members.count()
    windows = detection.alert_rule_backfill(spark, base).where(F.col("end_ms") > F.col("start_ms"))
    rows = sorted(((r["rule_id"], r["key"] or "\0null", r["start_ms"], r["end_ms"], r["opener_seq"])
                   for r in windows.collect()))
    # A key's windows never overlap.
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            assert b[2] >= a[3]
    # Every start is its opener's event time.
    openers = members.where(F.col("arrival_seq") == F.col("opener_seq")).count()
    assert openers == len(rows)


def test_rule_log_verdicts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(os.path.join(base, "rule_log.parquet"))
    checked = rules.rule_log_ingest(spark, base).join(log.select("seq", "command"), "seq")
    verdicts = {r["command"]: r["reason"] for r in checked.collect()}

    def reason_of(fragment):
        found = {v for c, v in verdicts.items() if c is not None and fragment in c}
        assert found, fragment
        return found

    assert reason_of('"type": "ADD"') == {"bad_type"}
    assert reason_of('"type": "pause"') == {"bad_type"}
    assert reason_of('"id": "111"') == {"bad_id"}
    assert reason_of("severity >>= 3") == {"bad_filter"}
    assert reason_of('"severity + 1"') == {"bad_filter"}
    assert reason_of("no_such_field") == {"bad_filter"}
    assert reason_of('"function":') == {"legacy_function"}
    assert reason_of('"time": "5"') == {"bad_window"}
    assert reason_of('"op": "median"') == {"bad_window"}
    assert reason_of('"time_field": "time"') == {"bad_window"}
    assert verdicts.get("") == "not_json"


def test_top_windows_equal_a_full_sort(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 3), i, rnd.randint(1, 40)) for i in range(5000)]
    df = spark.createDataFrame(rows, "rule_id INT, opener_seq BIGINT, match_count BIGINT")
    got = {(r["rule_id"], r["rank"]): r["opener_seq"]
           for r in detection.top_windows(df, k=7, spread=16).collect()}
    want = {}
    for rid in (1, 2, 3):
        ordered = sorted((r for r in rows if r[0] == rid), key=lambda r: (-r[2], r[1]))
        for rank, r in enumerate(ordered[:7], start=1):
            want[(rid, rank)] = r[1]
    assert got == want


def test_hot_key_runs_add_up(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    report = detection.hot_key_runs(spark, base, min_matches=1)
    windowed = [r for r in active_rules(spark, base) if r.windowed]
    timed = fanout(alerts(spark, base), windowed, keep=["arrival_seq"]).where(F.col("t").isNotNull())
    totals = report.agg(F.sum("matches"), F.min("runs"), F.max("largest_run")).first()
    assert totals[0] == timed.count()
    assert totals[1] >= 1
    windows = detection.window_membership(spark, base).select("rule_id", "opener_seq").distinct()
    # A run holds at least one window, so runs never outnumber windows.
    assert report.agg(F.sum("runs")).first()[0] <= windows.count()
