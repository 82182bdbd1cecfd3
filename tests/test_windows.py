"""Anchored windows in event-time, arrival and incremental (stream) modes."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire import engine
from tripwire.jobs.common import alerts
from tripwire.operators.anchored import assign_windows, gap_segments, hot_groups
from tripwire.operators.blocks import leaving_windows
from tripwire.plans.rulelog import Measure, Rule
from tripwire.sources import tables

T0 = 1704067200000
# seq, key, t offset: disorder within the delay, a match 1 ms before and one
# exactly at a window end, late rows and one far ahead.
ROWS = [(1, "a", 10000), (2, "a", 8000), (3, "b", 20000), (4, "a", 69999), (5, "a", 70000),
        (6, "b", 73501), (7, "a", 5000), (8, "a", 6000), (9, "b", 200000)]
COUNT_ALL = Rule(1, 1, "key", "true", 1, "t")


def _alerts(spark, rows=ROWS):
    data = [(seq, T0 + seq * 1000, key, T0 + t) for seq, key, t in rows]
    return spark.createDataFrame(data, "arrival_seq BIGINT, recv_ms BIGINT, key STRING, t BIGINT") \
        .withColumn("recv_ts", F.timestamp_millis("recv_ms")).drop("recv_ms")


def _starts(df):
    return sorted((r["key"], r["start_ms"] - T0, r["match_count"]) for r in df.collect())


def test_event_time_batch(spark):
    got = _starts(engine.evaluate(_alerts(spark), [COUNT_ALL]))
    assert got == [("a", 5000, 4), ("a", 69999, 2), ("b", 20000, 2), ("b", 200000, 1)]


def test_arrival_batch(spark):
    res = engine.evaluate(_alerts(spark), [COUNT_ALL], mode="arrival")
    assert _starts(res) == [("a", 5000, 2), ("a", 10000, 4), ("b", 20000, 3)]


def _brute_force(rows, length):
    """Reference: walk each key's matches in (t, seq) order."""
    out = {}
    by_key = {}
    for seq, key, t in rows:
        by_key.setdefault(key, []).append((t, seq))
    for key, items in by_key.items():
        end = None
        opener = None
        for t, seq in sorted(items):
            if end is None or t >= end:
                opener, end = seq, t + length
            out[seq] = opener
    return out


@pytest.mark.parametrize("split", [None, "CASE rule_id WHEN 1 THEN 7000 END"])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scan_matches_brute_force(spark, seed, split):
    rnd = random.Random(seed)
    keys = ["hot"] * 30 + ["k1", "k2", "k3", None, "sparse"]
    rows = []
    for i in range(3000):
        key = rnd.choice(keys)
        span = 2000000 if key in ("sparse", None) else 50000
        rows.append((i, key, rnd.randint(0, span)))
    df = spark.createDataFrame(
        [(seq, 1, 1, key, t, 7000) for seq, key, t in rows],
        "seq BIGINT, rule_id INT, version BIGINT, key STRING, t BIGINT, length_ms BIGINT")
    # Small Arrow batches make groups span batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = {r["seq"]: r["opener_seq"]
               for r in assign_windows(df, max_length_sql=split).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == _brute_force(rows, 7000)


def test_hot_keys_split_only(spark):
    rnd = random.Random(7)
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", rnd.randint(0, 3000000)) for i in range(4000)]
    df = spark.createDataFrame(
        [(seq, 1, 1, key, t, 60000) for seq, key, t in rows],
        "seq BIGINT, rule_id INT, version BIGINT, key STRING, t BIGINT, length_ms BIGINT")
    hot = hot_groups(df, hot_rows=1000)
    assert [tuple(r) for r in hot.collect()] == [(1, "hot")]
    got = assign_windows(df, max_length_sql="60000", hot=hot)
    assert {r["seq"]: r["opener_seq"] for r in got.collect()} == _brute_force(rows, 60000)


def test_counted_runs_equal_the_runs_of_matches(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(rnd.choice([1, 2]), rnd.choice(["a", "b", None]), rnd.randint(0, 300000)) for _ in range(400)],
                               "rule_id INT, key STRING, t BIGINT")
    each = gap_segments(df, "2000 * rule_id").groupBy("rule_id", "key", "_seg").count()
    counted = gap_segments(df, "2000 * rule_id", counted=True)
    assert counted.count() > 6
    assert {tuple(r) for r in counted.collect()} == {tuple(r) for r in each.collect()}


def test_spread_tables_get_more_partitions_as_they_grow(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(1000)  # 8,000 bytes
    assert tables.spread(rows).rdd.getNumPartitions() == cores
    monkeypatch.setattr(tables, "SPREAD_BYTES", 1000 // cores)
    assert tables.spread(rows).rdd.getNumPartitions() >= 8 * cores


def _arrival_model(rows, length, delay=3501):
    """Reference: arrival order, shared watermark, thresholds per opener."""
    out, top, open_ = {}, None, {}
    for seq, key, t in sorted(rows):
        wm = None if top is None else top - delay
        w = open_.get(key)
        if w is not None and wm is not None and wm >= w[1]:
            w = None
        if w is None:
            fire = (t + length) // 1000 * 1000
            w = (seq, fire if wm is None else max(fire, wm + 1))
            open_[key] = w
        out[seq] = w[0]
        top = t if top is None else max(top, t)
    return out


def test_arrival_hot_split_matches_model(spark):
    rnd = random.Random(11)
    rows, t = [], 0
    for i in range(3000):
        # Bursts separated by ten-minute pauses, with disorder inside bursts.
        t += rnd.randint(0, 4000) + (600000 if i % 150 == 0 else 0)
        key = "hot" if i % 4 else f"k{i % 5}"
        rows.append((i, key, t - rnd.randint(0, 20000)))
    top, data = None, []
    for seq, key, t in rows:
        wm = None if top is None else top - 3501
        data.append((seq, 1, 1, key, t, 60000, wm))
        top = t if top is None else max(top, t)
    df = spark.createDataFrame(
        data, "seq BIGINT, rule_id INT, version BIGINT, key STRING, t BIGINT, length_ms BIGINT, "
              "wm BIGINT")
    hot = hot_groups(df, hot_rows=1000)
    want = _arrival_model(rows, 60000)
    plain = {r["seq"]: r["opener_seq"] for r in assign_windows(df, "arrival").collect()}
    split = {r["seq"]: r["opener_seq"] for r in assign_windows(
        df, "arrival", hot=hot).collect()}
    assert plain == want
    assert split == want


@pytest.mark.parametrize("mode", ["event_time", "arrival"])
@pytest.mark.parametrize("lengths", [(7000,), (300, 7000, 40_000)])
def test_keys_without_pauses_are_scanned_in_blocks(spark, mode, lengths):
    """One key has a match every few ms, so that no gap separates its windows."""
    rnd = random.Random(5)
    rows, top = [], None
    for i in range(5000):
        t = i * 37 + rnd.randint(0, 900)
        key = ["hot", None, "hot", "warm"][i % 4] if i % 50 else f"k{i % 7}"
        rows.append((i, 1, 1 + i % len(lengths), key, t, lengths[i % len(lengths)], None if top is None else top - 35))
        top = t if top is None else max(top, t)
    df = spark.createDataFrame(rows, "seq BIGINT, rule_id INT, version BIGINT, key STRING, t BIGINT, "
                                     "length_ms BIGINT, wm BIGINT").repartition(3)
    fields = ["seq", "opener_seq", "opener_version", "start_ms", "end_ms", "close_ms"]
    found = lambda assigned: sorted(tuple(r) for r in assigned.select(*fields).collect())
    blocks = assign_windows(df, mode, hot=hot_groups(df, 1000), block_rows=170)
    assert "_blk" not in blocks.columns
    assert found(blocks) == found(assign_windows(df, mode))
    if len(lengths) == 1 and mode == "event_time":
        assert {r[0]: r[1] for r in found(blocks)} == _brute_force([(r[0], r[3], r[4]) for r in rows], 7000)


@pytest.mark.parametrize("seed", range(20))
def test_leaving_windows_equal_a_walk(seed):
    rnd = random.Random(seed)
    v = np.sort([rnd.randint(0, 60) for _ in range(rnd.randint(1, 40))])
    thr = v + np.array([rnd.choice([1, 5, 30]) for _ in v])
    upto, opener = leaving_windows(v, thr)
    for x in range(-1, 70):
        i, last = int(np.searchsorted(v, x)), None
        while i < len(v):
            last, i = i, int(np.searchsorted(v, thr[i]))
        j = int(np.searchsorted(upto, x))
        assert (int(opener[j]) if j < len(upto) else None) == last


def test_rule_failing_at_run_time_is_skipped(spark):
    frame = _alerts(spark).withColumn("note", F.lit("not a number"))
    # A made-up rule that passes analysis but raises under ANSI mode.
    broken = Rule(2, 1, "key", "CAST(note AS INT) > 3")
    res = engine.evaluate(frame, [COUNT_ALL, broken])
    assert {r["rule_id"] for r in res.collect()} == {1}


def test_times_in_nanoseconds_keep_their_windows(spark):
    """Many keys that each have times near 0 and near 10^18."""
    rows = [(20 * i + k, f"k{k}", t) for i, t in enumerate((0, 59_999, 10**18, 10**18 + 60_000)) for k in range(20)]
    frame = spark.createDataFrame([(s, k, t) for s, k, t in rows], "arrival_seq BIGINT, key STRING, t BIGINT") \
        .withColumn("recv_ts", F.timestamp_millis("arrival_seq"))
    got = sorted((r["key"], r["start_ms"], r["match_count"]) for r in engine.evaluate(frame, [COUNT_ALL]).collect())
    assert got == sorted((f"k{k}", t, n) for k in range(20) for t, n in ((0, 2), (10**18, 1), (10**18 + 60_000, 1)))


def test_measures_keep_the_type_of_their_values(spark):
    frame = _alerts(spark).withColumn("tags", F.array(F.lit("x"), "key")).withColumn(
        "geo", F.struct(F.lit("CA").alias("country"), F.col("arrival_seq").alias("asn")))
    measures = tuple(Measure(n, op, e, None) for n, op, e in (
        ("late", "last", "size(tags) > 0"), ("any", "max", "geo.asn > 9"), ("geo", "first", "geo"), ("tags", "last", "tags"),
        ("keys", "collect_set", "tags[0]")))
    rows = engine.evaluate(frame, [Rule(1, 1, "key", "arrival_seq < 5", 1, "t", measures)]).collect()
    data = {r["start_ms"] - T0: json.loads(r["data"]) for r in rows if r["key"] == "b"}
    assert data == {20000: {"late": True, "any": False, "geo": {"country": "CA", "asn": 3}, "tags": ["x", "b"],
                            "keys": ["x"]}}


@pytest.mark.parametrize("mode", ["event_time", "arrival"])
def test_hot_keys_change_no_result(spark, data_dir, mode):
    """The same rules with every key of 50 matches or more treated as hot."""
    base = os.path.join(data_dir, "sf0.001")
    rules = [Rule(i, 1, key, "severity >= 2", minutes, "event_ms", (Measure("n", "count", "1"), Measure("top", "max", "severity")))
             for i, (key, minutes) in enumerate((("src_ip", 3), ("user_name", 30), ("equipment", 1)))]
    rows = lambda hot_rows: sorted(map(str, engine.evaluate(alerts(spark, base), rules, mode, hot_rows=hot_rows).collect()))
    assert rows(50) == rows(10**9) != []
