"""A value that a rule cannot handle is NULL, for that rule and alert only."""

import json

import pytest

from tripwire import engine
from tripwire.functions.jsonvals import epoch_member
from tripwire.operators.fanout import fanout, with_windowed_time
from tripwire.plans.rulelog import Fold, Measure, Rule
from tripwire.schemas import ALERT_LOG_SCHEMA
from pyspark.sql import functions as F

T0 = 1741000000000


def log(spark, rows):
    """Made-up alerts: (severity, user_name, bytes_out), one a second."""
    df = spark.createDataFrame([(i, T0 + i * 1000, *r) for i, r in enumerate(rows)],
                               "arrival_seq long, event_ms long, severity int, user_name string, bytes_out long")
    df = df.withColumn("recv_ts", F.timestamp_millis("event_ms"))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in ALERT_LOG_SCHEMA if f.name not in df.columns}
    return df.withColumns(missing).withColumn("geo", F.struct(F.lit("de").alias("country"), F.col("severity").alias("asn")))


@pytest.mark.parametrize("filter_, matched", [
    ("severity * 1000000000 < 0", []),
    ("severity * 1000000000 > 0", [0, 1]),
    ("severity + 2147483646 < 0", []),
    ("cast(user_name as int) > 5", [2]),
    ("cast(bytes_out as int) = 1", [0]),
    ("exists(array(severity), x -> x * 1000000000 < 0)", []),
    ("severity >= 1 and user_name not like '-%'", [0, 2, 3]),
])
def test_filters_neither_fail_nor_wrap(spark, filter_, matched):
    alerts = log(spark, [(1, "x", 1), (2, None, (1 << 32) + 1), (3, "7", 5), (4, "seven", 0)])
    rules = [Rule(1, 1, "src_ip", filter_), Rule(2, 1, "src_ip", "severity = 4", 1, "event_ms", (Measure("n", "count", "1"),)),
             Rule(3, 1, "src_ip", filter_, 1, "event_ms", (Measure("n", "count", "1"),))]
    for prefilter in (True, False):
        found = fanout(alerts, rules, ["arrival_seq"], prefilter=prefilter).where("rule_id = 1")
        assert sorted(r.arrival_seq for r in found.collect()) == matched
    timed = with_windowed_time(alerts, rules, ["arrival_seq"]).where("_t is not null")
    assert {r.arrival_seq for r in timed.collect()} == {*matched, 3}


def test_measures_neither_fail_nor_wrap(spark):
    alerts = log(spark, [(3, "x", 1 << 62), (4, "5", 1 << 62), (1, "-", 4)])
    measures = (Measure("total", "sum", "bytes_out"), Measure("big", "max", "severity * 1000000000"),
                Measure("number", "sum", "cast(user_name as int)"), Measure("few", "count", "1", "severity * 1000000000 > 0"))
    fold = Fold("product", "1", "acc * e.severity * 100000")
    rules = [Rule(1, 1, "sensor", "true", 1, "event_ms", measures), Rule(2, 1, "sensor", "true", 1, "event_ms", (), fold)]
    got = {r.rule_id: json.loads(r.data) for r in engine.evaluate(alerts, rules).collect()}
    assert got == {1: {"big": 1000000000, "number": 5, "few": 1}, 2: {}}


def test_nested_values_keep_their_type(spark):
    alerts = log(spark, [(3, "x", 1), (12, "y", 2), (3, "z", 3)])
    measures = (Measure("most", "max", "geo"), Measure("least", "min", "array(severity)"),
                Measure("all", "collect_set", "array(severity)"), Measure("first", "first", "geo"))
    data = engine.evaluate(alerts, [Rule(1, 1, "sensor", "true", 1, "event_ms", measures)]).first().data
    assert json.loads(data) == {"most": {"country": "de", "asn": 12}, "least": [3], "all": [[3], [12]],
                                "first": {"country": "de", "asn": 3}}


def test_fractions_of_event_times_are_cut(spark):
    texts = ["1741000000000.99999999999", "-1.9", "1.7e12", "1741000000000.0000000001", '"12"']
    df = spark.createDataFrame([(f'{{"t": {t}}}',) for t in texts], "value string")
    got = df.select(epoch_member(F.parse_json("value"), "$.t").alias("t")).collect()
    assert [r.t for r in got] == [1741000000000, -1, 1700000000000, 1741000000000, 12]
