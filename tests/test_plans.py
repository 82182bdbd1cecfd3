"""Physical plan checks: one scan for the fan-out, pushed filters, pruned
columns, no Python operator outside the window scan."""

import os

import pytest
from pyspark.sql import functions as F

from tripwire import engine
from tripwire.jobs.common import active_rules, alerts
from tripwire.operators.fanout import fanout
from tripwire.plans.rulelog import Measure, Rule


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_rule_set_pushes_filters(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rule = Rule(1, 1, "src_ip", "equipment = 'waf-edge'", 3, "event_ms",
                (Measure("hits", "count", "1", "rule_name = 'brute force'"),))
    plan = _plan(fanout(spark.read.parquet(os.path.join(base, "alert_log.parquet")), [rule],
                        keep=["arrival_seq", "rule_name"]))
    assert "PushedFilters: [IsNotNull(equipment), EqualTo(equipment,waf-edge)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "url" not in scan and "detail" not in scan


def test_fanout_is_one_scan_without_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rules = active_rules(spark, base)
    plan = _plan(fanout(alerts(spark, base), rules, keep=["arrival_seq"]))
    assert plan.count("FileScan parquet") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_windows_shuffle_once_before_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rule = Rule(1, 1, "src_ip", "equipment = 'waf-edge'", 3, "event_ms",
                (Measure("hits", "count", "1", "rule_name = 'brute force'"),))
    plan = _plan(engine.evaluate(spark.read.parquet(os.path.join(base, "alert_log.parquet")),
                                 [rule]).where(F.col("match_count") > 0))
    before_scan = plan.split("MapInArrow")[1]
    assert before_scan.count("Exchange hashpartitioning") == 1
    assert plan.count("MapInArrow") == 1
    assert "partial_count" in plan


@pytest.mark.parametrize("mode", ["event_time", "arrival"])
def test_alerts_are_read_once_for_all_rules(spark, data_dir, monkeypatch, mode):
    """Hot keys, the watermark and both kinds of rules work on stored matches."""
    stored = []
    real = engine.staged
    monkeypatch.setattr(engine, "staged", lambda df, purpose: stored.append(_plan(df)) or real(df, purpose))
    rules = [Rule(1, 1, "src_ip", "severity >= 5"),
             Rule(2, 1, "src_ip", "severity >= 2", 3, "event_ms", (Measure("n", "count", "1"),))]
    result = engine.evaluate(alerts(spark, os.path.join(data_dir, "sf0.001")), rules, mode, hot_rows=50)
    assert sum(p.count("alert_log.parquet") for p in [*stored, _plan(result)]) == 1


def test_alerts_are_stored_once_however_many_rules_match(spark, monkeypatch):
    frame = spark.createDataFrame([(i, i * 1000, f"k{i % 2}", "text", i) for i in range(20)],
                                  "arrival_seq long, event_ms long, src_ip string, url string, severity int")
    frame = frame.withColumn("recv_ts", F.timestamp_millis("event_ms"))
    stored = {}
    real = engine.staged

    def noted(df, purpose):
        stored[purpose] = real(df, purpose)
        return stored[purpose]

    monkeypatch.setattr(engine, "staged", noted)
    rules = [*(Rule(i, 1, "src_ip", "severity >= 0") for i in range(1, 6)),
             Rule(6, 1, "src_ip", "severity >= 0", 3, "event_ms", (Measure("top", "max", "severity"),)),
             Rule(7, 1, "src_ip", "severity >= 0", 3, "event_ms", (Measure("last", "last", "url"),))]
    found = engine.evaluate(frame, rules).collect()
    assert stored["matches"].count() == 20
    assert len(found) == 5 * 20 + 4
    assert {r["data"] for r in found if r["rule_id"] >= 6} == {'{"top":18}', '{"top":19}', '{"last":"text"}'}
    texts = {r["data"] for r in found if r["rule_id"] < 6}
    assert len(texts) == 20 and '{"arrival_seq":3,"event_ms":3000,"src_ip":"k1","url":"text","severity":3}' in texts
    # A match carries no text that its own rule does not read.
    carried = engine.windowed_matches(frame, rules).select("rule_id", "url").distinct().collect()
    assert sorted(map(tuple, carried)) == [(6, None), (7, "text")]


def test_rules_are_tested_before_their_matches_are_exploded(spark):
    alerts = spark.createDataFrame([(1, 10, "a", 7), (2, 20, None, 8), (3, None, "b", 1)],
                                   "arrival_seq long, event_ms long, src_ip string, dst_port int")
    rules = [Rule(1, 5, "src_ip", "dst_port >= 7"), Rule(2, 6, "dst_port", "dst_port <> 8", 3, "event_ms")]
    found = fanout(alerts, rules, keep=["arrival_seq"])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (1, 1, 5, "a", None, False, None), (1, 2, 6, "7", 10, True, 180000),
        (2, 1, 5, None, None, False, None), (3, 2, 6, "1", None, True, 180000)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    exploded = [line for line in plan.splitlines() if "Generate explode" in line]
    assert len(exploded) == 1 and "CASE WHEN" not in exploded[0]
