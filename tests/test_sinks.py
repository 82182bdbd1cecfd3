"""Rule command stream ingest and the results sink."""

import json
import os

from pyspark.sql import functions as F
from tripwire.jobs import detection


def test_publish_round_trip(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    results = detection.alert_rule_backfill(spark, base)
    encoded = detection.wire_value(results)
    out = str(tmp_path / "topic")
    detection.publish(encoded, "text", out)
    published = [json.loads(line) for line in
                 (r["value"] for r in spark.read.text(out).collect())]
    expected = {(r["rule_id"], r["key"], r["start_ms"], r["end_ms"], r["data"])
                for r in results.collect()}
    def canonical(value):
        # Compare as parsed JSON: key order and number spelling are free.
        return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)

    assert {(p["ruleId"], p["key"], p["startTime"], p["endTime"], canonical(p["data"]))
            for p in published} == {(a, b, c, d, canonical(json.loads(e)))
                                    for a, b, c, d, e in expected}
    assert all(set(p) == {"ruleId", "key", "startTime", "endTime", "data"} for p in published)
