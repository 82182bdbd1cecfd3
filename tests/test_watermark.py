"""The blocked running maxima against brute force, with many blocks."""

import random

from tripwire.operators.watermark import group_prefix_max, with_watermark


def test_shared_watermark_many_blocks(spark):
    rnd = random.Random(5)
    rows = [(seq, rnd.choice([None, rnd.randint(0, 10**6)])) for seq in rnd.sample(range(5000), 800)]
    df = spark.createDataFrame(rows, "seq BIGINT, t BIGINT")
    got = {r["seq"]: r["wm"] for r in with_watermark(df, "t", "seq", 3500, block_width=37).collect()}
    for seq, _ in rows:
        earlier = [t for s, t in rows if s < seq and t is not None]
        assert got[seq] == (max(earlier) - 3501 if earlier else None)


def test_group_prefix_max_many_blocks(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", None]), seq, rnd.randint(0, 1000)) for seq in range(600)]
    df = spark.createDataFrame(rows, "g STRING, seq BIGINT, v BIGINT")
    for inclusive in (False, True):
        out = group_prefix_max(df, ["g"], "seq", "v", "m", inclusive=inclusive, block_width=13)
        got = {r["seq"]: r["m"] for r in out.collect()}
        for g, seq, _ in rows:
            before = [v for h, s, v in rows if h == g and (s <= seq if inclusive else s < seq)]
            assert got[seq] == (max(before) if before else None)
