"""Rule command validation and versioning."""

import json

from pyspark.sql import functions as F

from tripwire.plans import rulelog

COUNT = {"name": "n", "op": "count", "expr": "1", "where": None}
COMMANDS = [
    {"type": "add", "id": 1, "key": "src_ip", "filter": "severity >= 3"},
    {"type": "add", "id": 2, "key": "src_ip", "filter": "rule_name = 'port scan'",
     "window": {"time": 5, "time_field": "event_ms", "measures": [COUNT]}},
    "{\"type\": \"add\", \"id\": 3, ",                      # truncated
    "[1, 2]",                                              # not an object
    {"type": "ADD", "id": 4, "key": "src_ip", "filter": "true"},
    {"type": "add", "id": "5", "key": "src_ip", "filter": "true"},
    {"type": "add", "id": 6, "key": "nope", "filter": "true"},
    {"type": "add", "id": 7, "key": "src_ip", "filter": "severity + 1"},
    {"type": "add", "id": 8, "key": "src_ip", "filter": "true",
     "window": {"time": 3, "time_field": "event_ms", "function": "return result;"}},
    {"type": "add", "id": 9, "key": "src_ip", "filter": "true",
     "window": {"time": "5", "time_field": "event_ms", "measures": [COUNT]}},
    {"type": "add", "id": 10, "key": "src_ip", "filter": "true",
     "window": {"time": 5, "time_field": "event_ms",
                "measures": [{"name": "m", "op": "median", "expr": "1", "where": None}]}},
    {"type": "remove", "id": 1},
    {"type": "add", "id": 2, "key": "dst_ip", "filter": "true",
     "window": {"time": 1, "time_field": "event_ms", "measures": [COUNT]}},
    {"type": "pause", "id": 2},
    {"type": "remove", "id": 99},
    {"type": "add", "id": 11, "key": "src_ip", "filter": "true", "window": 5},
    {"type": "add", "id": 12, "key": "src_ip", "filter": "true", "window": [1]},
    {"type": "add", "id": 13, "key": "src_ip", "filter": "true", "window": None},
]
REASONS = [None, None, "not_json", "not_object", "bad_type", "bad_id", "bad_key", "bad_filter",
           "legacy_function", "bad_window", "bad_window", None, None, "bad_type", None,
           "bad_window", "bad_window", None]


def _log(spark):
    rows = [(i + 1, 1000 * (i + 1), c if isinstance(c, str) else json.dumps(c))
            for i, c in enumerate(COMMANDS)]
    return spark.createDataFrame(rows, "seq BIGINT, effective_ms BIGINT, command STRING") \
        .withColumn("published_ts", F.timestamp_millis("effective_ms")) \
        .withColumn("author", F.lit("test"))


def test_reasons(spark):
    got = {r["seq"]: r["reason"] for r in rulelog.ingest(_log(spark)).collect()}
    assert [got[i + 1] for i in range(len(COMMANDS))] == REASONS


def test_active_and_ranges(spark):
    ingested = rulelog.ingest(_log(spark))
    active = {r["rule_id"]: r["version"] for r in rulelog.active(ingested).collect()}
    assert active == {2: 13, 13: 18}
    ranges = {(r["rule_id"], r["version"]): (r["to_ms"], r["ended_by"])
              for r in rulelog.version_ranges(ingested).collect()}
    assert ranges == {(1, 1): (12000, "remove"), (2, 2): (13000, "add"), (2, 13): (None, None),
                      (13, 18): (None, None)}
    upserted = {r["rule_id"]: r["version"] for r in rulelog.upsert(ingested).collect()}
    assert upserted == {1: 1, 2: 13, 13: 18}
    at = {r["rule_id"]: r["version"] for r in rulelog.as_of(ingested, 12500).collect()}
    assert at == {2: 2}
