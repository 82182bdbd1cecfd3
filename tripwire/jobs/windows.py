"""Single-rule window reports over the alert log.

Each report is one detection rule -- a filter, a key column, a window length
and its measures -- run through the same engine as the rule log's rules, with
the measures turned into typed columns.  Windows are anchored: the first
match of a key opens ``[t, t + L)``, and the first match at or after the end
opens the next one; matches are ordered by (event_ms, arrival_seq).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire import engine
from tripwire.functions.network import register as register_network
from tripwire.jobs.common import alerts
from tripwire.plans.rulelog import Fold, Measure, Rule

WINDOW_COLUMNS = ["key", "opener_seq", "start_ms", "end_ms", "match_count"]

# A JSON integer member of the alert's ``detail`` text, NULL otherwise.
_DETAIL_INT = ("CASE WHEN schema_of_variant(variant_get(try_parse_json(detail), '{path}')) "
               "IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') "
               "THEN try_variant_get(try_parse_json(detail), '{path}', 'int') END")


def rule_windows(frame: DataFrame, rule: Rule) -> DataFrame:
    """Windows of one rule over ``frame`` (event-time mode)."""
    return engine.evaluate(frame, [rule])


def measure(name: str, sql_type: str) -> F.Column:
    """A measure of the result's JSON data as a typed column."""
    return F.get_json_object("data", f"$.{name}").cast(sql_type).alias(name)


def _report(spark: SparkSession, base_dir: str, key: str, filter_sql: str, minutes: int,
            measures: Sequence[Measure] = (), fold=None) -> DataFrame:
    rule = Rule(rule_id=1, version=1, key=key, filter=filter_sql, window_minutes=minutes,
                time_field="event_ms", measures=tuple(measures), fold=fold)
    return rule_windows(alerts(spark, base_dir), rule)


def anchored_window(spark: SparkSession, base_dir: str, filter_sql: str = "true",
                    key: str = "src_ip", minutes: int = 1) -> DataFrame:
    """Anchored windows of the matches of ``filter_sql`` per ``key``."""
    return _report(spark, base_dir, key, filter_sql, minutes).select(*WINDOW_COLUMNS)


def brute_force_burst_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sample rule: web-firewall alerts per source address in three-minute
    windows, counting the brute-force signatures (NULL when none)."""
    df = _report(spark, base_dir, "src_ip", "equipment = 'waf-edge'", 3,
                 [Measure("hit_count", "count", "1", "rule_name = 'brute force'")])
    return df.select(*WINDOW_COLUMNS, measure("hit_count", "bigint")).drop("match_count")


def auth_denied_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, 15-minute windows of HTTP 401 alerts (from the nested JSON
    detail): denials and the highest attempt number."""
    status = _DETAIL_INT.format(path="$.http.status")
    df = _report(spark, base_dir, "src_ip", f"{status} = 401", 15,
                 [Measure("denied", "count", "1", "action = 'deny'"),
                  Measure("max_attempt", "max", _DETAIL_INT.format(path="$.attempt"))])
    return df.select(*WINDOW_COLUMNS, measure("denied", "bigint"), measure("max_attempt", "int"))


def beacon_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, day-long windows of endpoint beacon alerts with the first
    and last destination contacted."""
    df = _report(spark, base_dir, "src_ip",
                 "equipment = 'edr-agent' AND rule_name = 'malware beacon'", 1440,
                 [Measure("first_dst", "first", "dst_ip"), Measure("last_dst", "last", "dst_ip")])
    return df.select(*WINDOW_COLUMNS, measure("first_dst", "string"), measure("last_dst", "string"))


def denial_ratio_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target host, five-minute windows of brute-force alerts (any case,
    surrounding spaces ignored) with the share of judged alerts denied."""
    df = _report(spark, base_dir, "dst_ip", "lower(trim(rule_name)) = 'brute force'", 5,
                 [Measure("denied", "count", "1", "action = 'deny'"),
                  Measure("judged", "count", "action")])
    denied = F.coalesce(measure("denied", "bigint"), F.lit(0)).cast("bigint")
    judged = F.coalesce(measure("judged", "bigint"), F.lit(0))
    return df.select(*WINDOW_COLUMNS, denied.alias("denied"),
                     F.when(judged > 0, denied / judged).cast("double").alias("denial_ratio"))


def dns_tunnel_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, hour-long windows of DNS tunnel alerts with the resolvers
    contacted (distinct, sorted)."""
    df = _report(spark, base_dir, "src_ip", "rule_name = 'dns tunnel'", 60,
                 [Measure("dsts", "collect_set", "dst_ip")])
    dsts = F.from_json(F.get_json_object("data", "$.dsts"), "array<string>")
    return df.select(*WINDOW_COLUMNS, F.coalesce(dsts, F.array().cast("array<string>")).alias("dsts"))


def exfil_volume_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, hour-long windows of large allowed transfers."""
    df = _report(spark, base_dir, "user_name", "action = 'allow' AND bytes_out > 10000000", 60,
                 [Measure("total_bytes", "sum", "bytes_out"), Measure("peak_bytes", "max", "bytes_out")])
    return df.select(*WINDOW_COLUMNS, measure("total_bytes", "bigint"), measure("peak_bytes", "bigint"))


def login_failure_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, ten-minute windows of failed logins with the first, last
    and number of distinct source addresses."""
    df = _report(spark, base_dir, "user_name", "rule_name = 'login failed'", 10,
                 [Measure("first_src", "first", "src_ip"), Measure("last_src", "last", "src_ip"),
                  Measure("srcs", "collect_set", "src_ip")])
    srcs = F.from_json(F.get_json_object("data", "$.srcs"), "array<string>")
    return df.select(*WINDOW_COLUMNS, measure("first_src", "string"), measure("last_src", "string"),
                     F.coalesce(F.size(srcs), F.lit(0)).cast("bigint").alias("distinct_srcs"))


def port_scan_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, five-minute windows of port scans with the distinct ports
    probed and their range."""
    df = _report(spark, base_dir, "src_ip", "rule_name = 'port scan'", 5,
                 [Measure("ports", "collect_set", "dst_port"), Measure("min_port", "min", "dst_port"),
                  Measure("max_port", "max", "dst_port")])
    ports = F.from_json(F.get_json_object("data", "$.ports"), "array<int>")
    return df.select(*WINDOW_COLUMNS,
                     F.coalesce(F.size(ports), F.lit(0)).cast("bigint").alias("distinct_ports"),
                     measure("min_port", "int"), measure("max_port", "int"))


def port_scan_windows_approx(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """The port-scan windows with a HyperLogLog estimate of distinct ports:
    state per window stays a fixed-size sketch however many ports arrive."""
    rule = Rule(1, 1, "src_ip", "rule_name = 'port scan'", 5, "event_ms")
    matches = engine.windowed_matches(alerts(spark, base_dir), [rule], extra=["dst_port"])
    assigned = engine.assigned_matches(matches.where(F.col("t").isNotNull()))
    return (assigned.groupBy("key", "opener_seq", "start_ms", "end_ms")
            .agg(F.count(F.lit(1)).alias("match_count"),
                 F.approx_count_distinct("dst_port", rsd).cast("double").alias("distinct_ports_est"))
            .select(*WINDOW_COLUMNS, "distinct_ports_est"))


def severity_escalation_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, half-hour windows telling whether severity rose from the
    first alert to the last."""
    df = _report(spark, base_dir, "src_ip", "severity BETWEEN 1 AND 5", 30,
                 [Measure("first_sev", "first", "severity"), Measure("last_sev", "last", "severity"),
                  Measure("max_sev", "max", "severity")])
    first, last = measure("first_sev", "int"), measure("last_sev", "int")
    return df.select(*WINDOW_COLUMNS, first, last, measure("max_sev", "int"),
                     (F.get_json_object("data", "$.last_sev").cast("int") >
                      F.get_json_object("data", "$.first_sev").cast("int")).alias("escalated"))


# The ordered fold behind login_fail_streak_fold: run of consecutive failed
# logins, the longest run, and whether a success followed a run of five.
FAIL_STREAK_INIT = "named_struct('run', 0, 'best', 0, 'owned', false)"
FAIL_STREAK_STEP = ("named_struct('run', IF(e.rule_name = 'login failed', acc.run + 1, 0), "
                    "'best', greatest(acc.best, IF(e.rule_name = 'login failed', acc.run + 1, 0)), "
                    "'owned', acc.owned OR (e.rule_name = 'login success' AND acc.run >= 5))")


def login_fail_streak_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """An ordered custom fold per window: the longest run of failed logins per
    source, and whether a success followed a run of at least five."""
    df = _report(spark, base_dir, "src_ip", "rule_name IN ('login failed', 'login success')", 15,
                 fold=Fold("streak", FAIL_STREAK_INIT, FAIL_STREAK_STEP))
    return df.select(*WINDOW_COLUMNS,
                     F.get_json_object("data", "$.streak.best").cast("int").alias("best_streak"),
                     F.get_json_object("data", "$.streak.owned").cast("boolean").alias("owned"))


def rule_filter(spark: SparkSession, base_dir: str,
                filter_sql: str = "equipment = 'waf-edge'") -> DataFrame:
    """Alerts for which a Spark SQL predicate is true (NULL is false)."""
    return alerts(spark, base_dir).where(F.expr(filter_sql)).select("arrival_seq")


def dynamic_key(spark: SparkSession, base_dir: str, key: str = "dst_port") -> DataFrame:
    """Each alert's grouping key read from a column named at run time."""
    frame = alerts(spark, base_dir)
    if key not in frame.columns:
        raise ValueError(f"unknown key column {key!r}")
    return frame.select("arrival_seq", F.col(key).cast("string").alias("key"))


def unknown_country_alerts(spark: SparkSession, base_dir: str, country: str = "CN") -> DataFrame:
    """Alerts not known to come from ``country``: a missing country counts as
    unequal (null-safe comparison), not unknown."""
    return (alerts(spark, base_dir)
            .where(~F.col("geo.country").eqNullSafe(F.lit(country)))
            .select("arrival_seq", F.col("geo.country").alias("country")))


# Injection and script markers in a raw request path, matched case-insensitively.
WEB_ATTACK_PATTERN = r"(?i)union\s+select|%27|<script"


def web_attack_payload_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowless rule flagging web requests that carry injection or script
    payloads, matched over the whole raw url."""
    return (alerts(spark, base_dir)
            .where(F.col("url").rlike(WEB_ATTACK_PATTERN))
            .select("arrival_seq", F.col("dst_ip").alias("key"),
                    F.length("url").cast("int").alias("url_length")))


def cidr_scope_alerts(spark: SparkSession, base_dir: str, net: str = "10.255.0.0/16") -> DataFrame:
    """Windowless rule calling the registered ``in_cidr`` function from rule
    text: alerts whose source lies inside an IPv4 network."""
    register_network(spark)
    escaped = net.replace("'", "\\'")
    return (alerts(spark, base_dir)
            .where(F.expr(f"in_cidr(src_ip, '{escaped}')"))
            .select("arrival_seq", F.col("src_ip").alias("key")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name) stating what some of the
# reports return; the tests compare the Spark jobs with it.

RULE_FILTER_SQL = "SELECT arrival_seq FROM alert_log WHERE equipment = 'waf-edge'"

DYNAMIC_KEY_SQL = "SELECT arrival_seq, CAST(dst_port AS VARCHAR) AS key FROM alert_log"

UNKNOWN_COUNTRY_SQL = """
SELECT arrival_seq, geo.country AS country FROM alert_log
WHERE geo.country IS DISTINCT FROM 'CN'
"""

WEB_ATTACK_SQL = r"""
SELECT arrival_seq, dst_ip AS key, CAST(length(url) AS INTEGER) AS url_length FROM alert_log
WHERE url IS NOT NULL AND regexp_matches(url, '(?i)union\s+select|%27|<script')
"""


def anchored_window_sql(filter_sql: str, key: str, minutes: int, measures: str = "") -> str:
    """Anchored windows as a recursive CTE: each key's next window starts at
    its first match at or after the previous window's end."""
    length = minutes * 60000
    extra = f", {measures}" if measures else ""
    return f"""
WITH RECURSIVE m AS (
  SELECT CAST({key} AS VARCHAR) AS key, event_ms AS t, arrival_seq AS seq, *
  FROM alert_log WHERE ({filter_sql}) AND event_ms IS NOT NULL
), a(key, start_ms) AS (
  SELECT key, min(t) FROM m GROUP BY key
  UNION ALL
  SELECT a.key, min(m.t) FROM a JOIN m
    ON m.key IS NOT DISTINCT FROM a.key AND m.t >= a.start_ms + {length}
  GROUP BY a.key
)
SELECT a.key, min(m.seq) FILTER (WHERE m.t = a.start_ms) AS opener_seq, a.start_ms,
       a.start_ms + {length} AS end_ms, count(*) AS match_count{extra}
FROM a JOIN m ON m.key IS NOT DISTINCT FROM a.key
  AND m.t >= a.start_ms AND m.t < a.start_ms + {length}
GROUP BY a.key, a.start_ms
"""


ANCHORED_WINDOW_SQL = anchored_window_sql("true", "src_ip", 1)

BRUTE_FORCE_BURST_SQL = """
SELECT key, opener_seq, start_ms, end_ms, hit_count FROM (""" + anchored_window_sql(
    "equipment = 'waf-edge'", "src_ip", 3,
    "nullif(count(*) FILTER (WHERE m.rule_name = 'brute force'), 0) AS hit_count") + ")"

PORT_SCAN_WINDOWS_SQL = anchored_window_sql(
    "rule_name = 'port scan'", "src_ip", 5,
    "count(DISTINCT m.dst_port) AS distinct_ports, min(m.dst_port) AS min_port, "
    "max(m.dst_port) AS max_port")

LOGIN_FAILURE_WINDOWS_SQL = anchored_window_sql(
    "rule_name = 'login failed'", "user_name", 10,
    "arg_min(m.src_ip, [m.t, m.seq]) FILTER (WHERE m.src_ip IS NOT NULL) AS first_src, "
    "arg_max(m.src_ip, [m.t, m.seq]) FILTER (WHERE m.src_ip IS NOT NULL) AS last_src, "
    "count(DISTINCT m.src_ip) AS distinct_srcs")

SEVERITY_ESCALATION_SQL = """
SELECT *, last_sev > first_sev AS escalated FROM (""" + anchored_window_sql(
    "severity BETWEEN 1 AND 5", "src_ip", 30,
    "arg_min(m.severity, [m.t, m.seq]) AS first_sev, arg_max(m.severity, [m.t, m.seq]) AS last_sev, "
    "max(m.severity) AS max_sev") + ")"

EXFIL_VOLUME_SQL = anchored_window_sql(
    "action = 'allow' AND bytes_out > 10000000", "user_name", 60,
    "CAST(sum(m.bytes_out) AS BIGINT) AS total_bytes, max(m.bytes_out) AS peak_bytes")

DNS_TUNNEL_SQL = anchored_window_sql(
    "rule_name = 'dns tunnel'", "src_ip", 60,
    "coalesce(list_sort(list(DISTINCT m.dst_ip) FILTER (WHERE m.dst_ip IS NOT NULL)), []) AS dsts")

DENIAL_RATIO_SQL = """
SELECT key, opener_seq, start_ms, end_ms, match_count, denied,
       CASE WHEN judged > 0 THEN denied / judged END AS denial_ratio FROM (""" + anchored_window_sql(
    "lower(trim(rule_name)) = 'brute force'", "dst_ip", 5,
    "count(*) FILTER (WHERE m.action = 'deny') AS denied, count(m.action) AS judged") + ")"
