"""Message verdicts and decoding against a Python json model."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tripwire.functions.jsonvals import classify_json_text
from tripwire.jobs import messages

INT32 = (-(1 << 31), (1 << 31) - 1)
INT64 = (-(1 << 63), (1 << 63) - 1)


def _int(v, lo_hi):
    if isinstance(v, int) and not isinstance(v, bool) and lo_hi[0] <= v <= lo_hi[1]:
        return v
    return None


def _epoch(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return _int(v, INT64)
    if isinstance(v, float):
        return int(math.trunc(v)) if math.isfinite(v) and abs(v) < 2 ** 63 else None
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return _int(int(v), INT64)
    return None


def decode_model(base):
    table = pq.read_table(os.path.join(base, "alert_messages.parquet"), columns=["ingest_seq", "value"])
    seen = {}
    for seq, value in zip(table.column("ingest_seq").to_pylist(), table.column("value").to_pylist()):
        seen.setdefault(seq, value)
    out = []
    for seq, value in seen.items():
        if classify_json_text(value) is not None:
            continue
        obj = json.loads(value)
        text = {k: obj.get(k) if isinstance(obj.get(k), str) else None
                for k in ("src_ip", "dst_ip", "city", "rule_name", "equipment", "user_name")}
        t = _epoch(obj["event_ms"]) if "event_ms" in obj else _epoch(obj.get("time"))
        out.append((seq, t, text["src_ip"], text["dst_ip"], text["city"], text["rule_name"],
                    text["equipment"], _int(obj.get("severity"), INT32),
                    _int(obj.get("dst_port"), INT32), text["user_name"]))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = sorted(tuple(r) for r in messages.json_event_decode(spark, base).collect())
    assert got == decode_model(base)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_message_lands_or_is_quarantined(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    verdicts = messages.malformed_record_split(spark, base)
    total = verdicts.count()
    assert total == verdicts.select("ingest_seq").distinct().count()
    landed = messages.alert_message_landing(spark, base).count()
    rejected = verdicts.where("NOT accepted").count()
    assert landed + rejected == total
