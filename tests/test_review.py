"""Reviews of rules and results against plain Python over the single matches."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripwire import engine
from tripwire.jobs import detection, messages, nightly, review
from tripwire.jobs.common import active_rules, alerts, versioned_rules
from tripwire.plans.rulelog import Measure, Rule
from tripwire.schemas import RESULT_COLUMNS


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def matched(spark, base):
    """Alerts by active rule."""
    found = defaultdict(set)
    for r in detection.rule_fanout(spark, base).collect():
        found[r.rule_id].add(r.arrival_seq)
    return found


def test_overlap_equals_all_pairs(spark, base, matched):
    want = {(a, b): (len(matched[a]), len(matched[b]), len(matched[a] & matched[b]),
                     len(matched[a] & matched[b]) / len(matched[a] | matched[b]))
            for a in matched for b in matched if a < b and matched[a] & matched[b]}
    got = {(r.rule_a, r.rule_b): (r.matches_a, r.matches_b, r.shared, r.jaccard) for r in review.rule_overlap(spark, base).collect()}
    assert got == want and want


def test_retro_hunt_finds_what_live_rules_missed(spark, base, matched):
    live = defaultdict(set)
    for r in detection.rule_asof_match(spark, base).collect():
        live[r.rule_id].add(r.arrival_seq)
    missed = {i: seqs - live[i] for i, seqs in matched.items()}
    got = review.retro_hunt(spark, base)
    rules = active_rules(spark, base)
    # The same results from a table that holds, for each rule, only missed alerts.
    frame = alerts(spark, base)
    rows = []
    for r in rules:
        if missed.get(r.rule_id):
            rest = frame.where(F.col("arrival_seq").isin(sorted(missed[r.rule_id])))
            rows += engine.evaluate(rest, [r]).collect()
        if len(rows) > 300:
            rules = rules[:rules.index(r) + 1]
            break
    tried = {r.rule_id for r in rules}
    assert sorted(map(str, got.where(F.col("rule_id").isin(*tried)).select(*RESULT_COLUMNS).collect())) == sorted(map(str, rows)) != []


def test_change_impact(spark, base):
    window = dict(window_minutes=30, time_field="event_ms", measures=(Measure("n", "count", "1"),))
    old, new = Rule(7, 11, "src_ip", "severity >= 3", **window), Rule(7, 12, "dst_ip", "severity >= 4 or action = 'deny'")
    same = Rule(7, 13, "src_ip", "severity >= 4 or action = 'deny'", **window)
    frame = alerts(spark, base)
    rows = {(r.version, r.previous_version): tuple(r)[3:] for r in
            review.compare_definitions(frame, [(new, old), (old, new), (same, new)]).collect()}
    a, b = ({r.arrival_seq for r in frame.where(x.filter).collect()} for x in (old, new))
    results = [engine.evaluate(frame, [r]).count() for r in (new, old, same)]
    assert rows[12, 11] == (len(a & b), len(b - a), len(a - b), results[0], results[1])
    assert rows[11, 12] == (len(a & b), len(a - b), len(b - a), results[1], results[0])
    assert rows[13, 12] == (len(b), 0, 0, results[2], results[0])


def test_change_impact_takes_each_add_after_another(spark, base):
    versions = defaultdict(list)
    for r in versioned_rules(spark, base):
        versions[r.rule_id].append(r.version)
    want = {(i, b, a) for i, v in versions.items() for a, b in zip(sorted(v), sorted(v)[1:])}
    assert {tuple(r)[:3] for r in review.rule_change_impact(spark, base).collect()} == want


@pytest.mark.parametrize("block_ms", [7, 10**9])
def test_incidents_merge_chains_of_spans(spark, block_ms):
    spans = [("a", 1, 0, 10, 2), ("a", 2, 10, 12, 1), ("a", 1, 13, 13, 1), ("a", 3, 14, 90, 5), ("a", 1, 20, 21, 1),
             ("a", 2, 40, 95, 1), ("a", 2, 95, 95, 1), ("a", 2, 96, 99, 1), ("b", 1, 5, 6, 1), ("b", 1, 5, 6, 1), ("b", 2, 5, 30, 1)]
    df = spark.createDataFrame(spans, "key string, rule_id int, start_ms long, end_ms long, match_count long")
    got = sorted(tuple(r) for r in review.incidents(df, block_ms).select(
        "key", "start_ms", "end_ms", "results", "matches", "rule_ids").collect())
    assert got == [("a", 0, 12, 2, 3, [1, 2]), ("a", 13, 13, 1, 1, [1]), ("a", 14, 95, 4, 8, [1, 2, 3]),
                   ("a", 96, 99, 1, 1, [2]), ("b", 5, 30, 3, 3, [1, 2])]


def test_every_result_is_in_one_incident(spark, base):
    keys = {r.rule_id for r in active_rules(spark, base) if r.key == "src_ip"}
    rows = [r for r in detection.alert_rule_backfill(spark, base).collect() if r.rule_id in keys and r.key is not None]
    found = defaultdict(list)
    for r in review.source_incidents(spark, base).collect():
        found[r.src_ip].append(r)
    assert sum(i.results for v in found.values() for i in v) == len(rows)
    for r in rows:
        homes = [i for i in found[r.key] if i.start_ms <= r.end_ms and r.start_ms <= i.end_ms]
        assert len(homes) == 1 and homes[0].start_ms <= r.start_ms and r.end_ms <= homes[0].end_ms


def test_nightly_run_twice_and_after_a_crash(spark, data_dir, tmp_path, monkeypatch):
    base, out = os.path.join(data_dir, "odd"), str(tmp_path / "nightly")
    nightly.run(spark, base, out)
    ledger = lambda: {(r.output, r.rule_id): r.row_count for r in nightly.ledger(nightly.read(spark, out)).collect()}
    first = ledger()
    with monkeypatch.context() as m:
        m.setattr(engine, "evaluate", None)  # Fails with half of the tables written.
        with pytest.raises(TypeError):
            nightly.run(spark, base, out)
    assert ledger() == first
    nightly.run(spark, base, out)
    assert ledger() == first

    verdicts = messages.malformed_record_split(spark, base)
    assert first["landed", None] == verdicts.where("accepted").count() > 0
    assert first["quarantined", None] == verdicts.where("not accepted").count() > 0
    of = lambda name: {rule: n for (output, rule), n in first.items() if output == name}
    assert set(of("rule_set")) == {r.rule_id for r in active_rules(spark, base)}
    skipped = {r.rule_id for r in messages.skipped_message_rules(spark, base).collect()}
    assert set(of("skipped_rules")) == skipped and not skipped & {*of("results"), *of("time_rejects")}
    results = messages.message_rule_backfill(spark, base).groupBy("rule_id").count().collect()
    assert of("results") == {r[0]: r[1] for r in results} and of("time_rejects")
