"""Rule fan-out: test every alert against every rule in one pass.

Rules are inlined as Spark SQL expressions, so the "join" of alerts and rules
disappears: one projection evaluates each predicate and explodes the matching
(alert, rule) pairs.  The OR of all predicates is applied first so that, where
the predicates allow it, it reaches the Parquet scan as pushed filters.

Rule versions with an arrival-time range (as-of matching) get the range test
ANDed into their predicate, so a version only sees alerts that arrived while
it was in force.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions.tolerant import tolerant
from tripwire.plans.rulelog import Rule
from tripwire.session import compile_in_parts, null_on_error
from tripwire.sources.tables import spread

MATCH_FIELDS = [
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("version", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("t", T.LongType()),
    T.StructField("windowed", T.BooleanType()),
    T.StructField("length_ms", T.LongType()),
]


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def predicate_sql(rule: Rule, arrival_ms: Optional[str] = None) -> Optional[str]:
    """SQL text of the rule's filter, restricted to its arrival range when it
    has one (``arrival_ms`` names the arrival-time column).

    Returns None for a version whose range is empty (it never applies).
    """
    pred = f"({rule.filter})"
    if arrival_ms is not None and (rule.from_ms is not None or rule.to_ms is not None):
        if rule.from_ms is not None and rule.to_ms is not None and rule.to_ms <= rule.from_ms:
            return None
        if rule.from_ms is not None:
            pred += f" AND {quote_name(arrival_ms)} >= {int(rule.from_ms)}"
        if rule.to_ms is not None:
            pred += f" AND {quote_name(arrival_ms)} < {int(rule.to_ms)}"
    return pred


def _rule_struct_sql(rule: Rule, columns: Sequence[str]) -> str:
    """What a match takes from its rule, as constants; key and time field are
    positions in ``columns``."""
    number = lambda v, kind: f"CAST({'NULL' if v is None else int(v)} AS {kind})"
    time = columns.index(rule.time_field) if rule.windowed else None
    return (f"named_struct('rule_id', {number(rule.rule_id, 'INT')}, 'version', {number(rule.version, 'BIGINT')}, "
            f"'windowed', {'true' if rule.windowed else 'false'}, 'length_ms', {number(rule.length_ms, 'BIGINT')}, "
            f"'key', {number(columns.index(rule.key), 'INT')}, 't', {number(time, 'INT')})")


def _column_at_sql(position: str, used: set, columns: Sequence[str], kind: str) -> str:
    """SQL reading the column at a position, out of those in ``used``."""
    if not used:
        return f"CAST(NULL AS {kind})"
    return f"CASE {position} " + " ".join(
        f"WHEN {columns.index(c)} THEN CAST({quote_name(c)} AS {kind})" for c in sorted(used)) + " END"


# Up to this many rules the OR of their predicates is applied first: it can
# reach the Parquet scan.  Beyond it the disjunction is rarely pushable and
# would only evaluate every predicate twice.
PREFILTER_MAX_RULES = 16


def fanout(alerts: DataFrame, rules: Sequence[Rule], keep: Sequence[str],
           arrival_ms: Optional[str] = None, prefilter: Optional[bool] = None,
           listed: Optional[Callable[[DataFrame], DataFrame]] = None) -> DataFrame:
    """One row per (alert, rule version) whose predicate is true.

    NULL predicates count as false, and so does a predicate that cannot handle a
    value of the alert.  Output columns: ``keep`` followed by
    rule_id, version, key, t (the rule's time field, NULL for windowless
    rules), windowed and length_ms.  With no rules the result is empty with
    the same columns.  The whole fan-out is generated as one SQL expression,
    which keeps planning cost flat in the number of rules.  ``listed`` may change or
    store the alerts with their lists of rules, before these become a row each.
    """
    keep = list(keep)
    entries = []
    for rule in rules:
        pred = predicate_sql(rule, arrival_ms)
        if pred is not None:
            entries.append((rule, pred))
    if not entries:
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in MATCH_FIELDS]
        none = alerts.where(F.lit(False))
        return (none if listed is None else listed(none)).select(*keep, *nulls)
    compile_in_parts(alerts.sparkSession)
    with null_on_error(alerts.sparkSession):
        return _fanned_out(alerts, entries, keep, prefilter, listed)


def _fanned_out(alerts: DataFrame, entries: list, keep: list, prefilter: Optional[bool],
                listed: Optional[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    source, spark = alerts, alerts.sparkSession
    predicates = [tolerant(spark, p) for _, p in entries]
    if prefilter is None:
        prefilter = len(entries) <= PREFILTER_MAX_RULES
    if prefilter:
        source = alerts.where(reduce(Column.__or__, predicates))
    # Each predicate becomes its own boolean column of one projection, where
    # Spark evaluates an expression shared by several rules (say, parsing the
    # same JSON column) once per row.
    needed = sorted({r.key for r, _ in entries} |
                    {r.time_field for r, _ in entries if r.windowed})
    carried = [c for c in needed if c not in keep]
    flags = [p.alias(f"_p{i}") for i, p in enumerate(predicates)]
    tested = spread(source).select(*keep, *carried, *flags)
    # The list of rules that match is a column of its own: only there is it compiled.
    # The explode then makes one row per match and not one per rule.
    hits = F.array(*[F.when(F.col(f"_p{i}"), F.lit(i)) for i in range(len(entries))])
    tested = tested.select(*keep, *carried, hits.alias("_hits"))
    if listed is not None:
        tested = listed(tested)
    pairs = tested.select(*keep, *carried, F.explode(F.array_compact("_hits")).alias("_hit"))
    catalog = "array(" + ", ".join(_rule_struct_sql(r, needed) for r, _ in entries) + ")"
    pairs = pairs.withColumn("_rule", F.expr(f"{catalog}[_hit]"))
    values = {"key": F.expr(_column_at_sql("_rule.key", {r.key for r, _ in entries}, needed, "STRING")),
              "t": F.expr(_column_at_sql("_rule.t", {r.time_field for r, _ in entries if r.windowed}, needed, "BIGINT"))}
    return pairs.select(*keep, *[values.get(f.name, F.col("_rule." + f.name)).alias(f.name) for f in MATCH_FIELDS])


def rule_sets(alerts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(rules, alerts): every set of rules that some alert matches, as a sorted array
    of rule ids, with the number of its alerts.  Rules need ids of their own.

    Alerts that match the same rules are counted together before the shuffle, which
    carries sets instead of matches."""
    with null_on_error(alerts.sparkSession):
        hits = [F.when(tolerant(alerts.sparkSession, f"({r.filter})"), F.lit(r.rule_id))
                for r in sorted(rules, key=lambda r: r.rule_id)]
        found = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<int>")
        sets = spread(alerts).select(found.alias("rules"))
    return sets.where(F.size("rules") > 0).groupBy("rules").agg(F.count("*").alias("alerts"))


def referenced_columns(texts: Sequence[Optional[str]], columns: Sequence[str]) -> list:
    """Event columns an expression text may refer to (a safe superset)."""
    out = []
    joined = "\n".join(t for t in texts if t)
    for c in columns:
        if re.search(r"(?<![\w.])" + re.escape(c) + r"(?!\w)", joined) or \
                re.search(r"\." + re.escape(c) + r"(?!\w)", joined):
            out.append(c)
    return out


def with_windowed_time(alerts: DataFrame, rules: Sequence[Rule], keep: Sequence[str],
                       out: str = "_t", arrival_ms: Optional[str] = None) -> DataFrame:
    """Per alert: ``out`` = the highest event time among its windowed matches
    (NULL when none), computed without exploding the matches.  As in
    :func:`fanout`, each predicate is first a boolean column of one
    projection, so expressions shared by rules are evaluated once per row."""
    entries = []
    for rule in rules:
        if rule.windowed:
            pred = predicate_sql(rule, arrival_ms)
            if pred is not None:
                entries.append((rule, pred))
    keep = list(keep)
    if not entries:
        return alerts.select(*keep, F.lit(None).cast("bigint").alias(out))
    times = sorted({r.time_field for r, _ in entries} - set(keep))
    with null_on_error(alerts.sparkSession):
        flags = spread(alerts).select(*keep, *times, *[
            tolerant(alerts.sparkSession, p).alias(f"_p{i}") for i, (_, p) in enumerate(entries)])
    terms = [f"CASE WHEN _p{i} THEN CAST({quote_name(r.time_field)} AS BIGINT) END"
             for i, (r, _) in enumerate(entries)]
    top = terms[0] if len(terms) == 1 else "greatest(" + ", ".join(terms) + ")"
    return flags.select(*keep, F.expr(top).alias(out))
