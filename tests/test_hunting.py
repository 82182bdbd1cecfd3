"""Gaps, attack chains and fast clocks against plain Python over single alerts."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tripwire.jobs import detection, hunting
from tripwire.jobs.common import alerts
from tripwire.plans.rulelog import Rule


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_gaps_are_the_alerts_without_a_match(spark, base):
    matched = {r.arrival_seq for r in detection.rule_fanout(spark, base).select("arrival_seq").distinct().collect()}
    every, missed, last = Counter(), Counter(), {}
    for a in alerts(spark, base).select("arrival_seq", "equipment", "rule_name", "recv_ts").collect():
        pair = (a.equipment, a.rule_name)
        every[pair] += 1
        if a.arrival_seq not in matched:
            missed[pair] += 1
            last[pair] = max(a.recv_ts, last.get(pair, a.recv_ts))
    got = {(r.equipment, r.rule_name): (r.alerts, r.unmatched, r.last_unmatched)
           for r in hunting.detection_gaps(spark, base).collect()}
    assert got == {p: (every[p], n, last[p]) for p, n in missed.items()} and got
    assert sum(missed.values()) + len(matched) == sum(every.values())


def test_without_rules_everything_is_a_gap(spark, base):
    rows = hunting.unmatched_signatures(alerts(spark, base), []).collect()
    assert rows and all(r.alerts == r.unmatched for r in rows)


def chains_by_hand(rows, stages, minutes):
    """Walk back from each alert of the last stage."""
    by_source, best = defaultdict(list), {}
    for seq, src, t, name in rows:
        if src is not None and t is not None:
            by_source[src].append((t, seq, name))
    for src, items in by_source.items():
        items.sort(key=lambda i: i[:2])
        for at, (end, _, name) in enumerate(items):
            if name not in stages[-1]:
                continue
            path = [at]
            for names in reversed(stages[:-1]):
                path.append(next((i for i in range(path[-1] - 1, -1, -1) if items[i][2] in names), None))
                if path[-1] is None:
                    break
            if path[-1] is None or end - items[path[-1]][0] >= minutes * 60000:
                continue
            seqs = [items[i][1] for i in reversed(path)]
            best.setdefault(seqs[0], (src, items[path[-1]][0], end, seqs))
    return best


def as_chains(df):
    rows = df.collect()
    found = {r.first_seq: (r.src_ip, r.start_ms, r.end_ms, r.alert_seqs) for r in rows}
    assert len(found) == len(rows)
    return found


def test_chains_of_random_alerts(spark):
    # Made-up alerts: few sources, many equal times, and some without source or time.
    rng = random.Random(4)
    rows = [(seq, rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *(i * 3_000_000 for i in range(60))]),
             rng.choice(["scan", "hit", "leak", "other", None])) for seq in rng.sample(range(5000), 700)]
    frame = spark.createDataFrame(rows, "arrival_seq long, src_ip string, event_ms long, rule_name string")
    for minutes in (60, 400, 100000):
        got = as_chains(hunting.chains(frame, ["rule_name = 'scan'", "rule_name = 'hit'", "rule_name = 'leak'"], minutes))
        assert got == chains_by_hand(rows, [["scan"], ["hit"], ["leak"]], minutes)
    assert got
    # One stage may serve as the next one too.
    got = as_chains(hunting.chains(frame, ["rule_name = 'hit'"] * 2, 100))
    assert got == chains_by_hand(rows, [["hit"]] * 2, 100) and got


def test_chains_of_the_log(spark, base):
    stages = [["port scan"], ["brute force", "sql injection", "xss attempt", "path traversal", "web shell upload"],
              ["malware beacon", "data exfiltration", "dns tunnel"]]
    rows = [tuple(r) for r in alerts(spark, base).select("arrival_seq", "src_ip", "event_ms", "rule_name").collect()]
    assert as_chains(hunting.attack_chains(spark, base)) == chains_by_hand(rows, stages, 4320)


def clock_losses_by_hand(alert_rows):
    """alert_rows: (seq, sensor, arrival in ms, times of its matches)."""
    lead, sound, lost, ahead = None, None, Counter(), {}
    for seq, sensor, arrived, times in sorted(alert_rows):
        for t in times:
            if lead and t <= lead[0] - 3501 and (sound is None or t > sound - 3501):
                lost[lead[1]] += 1
        top = max(times)
        ahead[seq] = (sensor, top - arrived)
        if lead is None or top > lead[0]:
            lead = (top, seq)
        if top <= arrived:
            sound = top if sound is None else max(sound, top)
    return {seq: (*ahead[seq], n) for seq, n in lost.items()}


def test_fast_clock_takes_the_blame_once(spark):
    # Made-up alerts: the third is a minute ahead, so that the next two come late.
    rows = [(1, "s1", 0, 0), (2, "s1", 1000, 900), (3, "s2", 2000, 62000), (4, "s1", 3000, 2900), (5, "s1", 4000, 3900),
            (6, "s1", 70000, 69900), (7, "s1", 71000, 10)]
    frame = spark.createDataFrame(rows, "arrival_seq long, sensor string, ms long, t long").withColumn(
        "recv_ts", F.timestamp_millis("ms"))
    rules = [Rule(1, 1, "sensor", "true", 1, "t"), Rule(2, 1, "sensor", "t > 3000", 1, "t")]
    assert [tuple(r) for r in hunting.losses_to_fast_clocks(frame, rules).collect()] == [(3, "s2", 60000, 3)]
    assert hunting.losses_to_fast_clocks(frame.where("arrival_seq <> 3"), rules).count() == 0
