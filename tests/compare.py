"""Helpers comparing Spark results with DuckDB reference SQL."""

import math
import os

import duckdb

TABLES = ("alert_log", "alert_messages", "rule_log")


def duckdb_rows(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, base_dir, sql):
    cols, expected = duckdb_rows(base_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the reference SQL"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
