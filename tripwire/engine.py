"""The front door: evaluate a rule set over a DataFrame of alerts.

``evaluate(alerts, rules, mode)`` returns one row per closed window of a
windowed rule and one row per match of a windowless rule, all in the result
shape of :data:`tripwire.schemas.RESULT_SCHEMA`.

Plan shape (batch):

* one scan of the alerts with all predicates inlined; alerts are stored once, with
  the list of rules that they match;
* windowless rules: their matches are results, without a shuffle;
* windowed rules: one hash exchange on (rule, key), the window scan, then one
  aggregation that combines per window map-side.

Modes:

* ``event_time`` (default): windows follow event time, ties broken by the
  arrival sequence;
* ``arrival``: windows follow arrival order and the shared watermark, as the
  original streaming engine forms them; open windows are returned with
  ``closed`` false.
"""

from __future__ import annotations

from functools import reduce
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.operators.anchored import HOT_GROUP_ROWS, assign_windows, hot_groups
from tripwire.operators.fanout import fanout, referenced_columns
from tripwire.operators.measures import window_results
from tripwire.operators.watermark import with_watermark
from tripwire.plans.rulelog import ExpressionChecker, Rule
from tripwire.schemas import DEFAULT_DELAY_MS, RESULT_COLUMNS, RESULT_SCHEMA
from tripwire.session import null_on_error, staged


def arrival_millis(alerts: DataFrame, arrival: str) -> Column:
    dtype = alerts.schema[arrival].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_millis(F.col(arrival).cast("timestamp"))
    return F.col(arrival).cast("bigint")


def rule_matches(alerts: DataFrame, rules: Sequence[Rule], *, seq: str = "arrival_seq",
                 arrival: str = "recv_ts", as_of: bool = False, extra: Sequence[str] = (),
                 payload: Optional[str] = None, lean: bool = True, store: bool = False) -> DataFrame:
    """Every match of every rule, from one pass over the alerts.

    Matches carry the event columns that measures and folds read.  If ``lean``, a
    column is NULL in matches of rules that read it in none of their versions; where
    rules may change before a match's window closes, it must stay.  With ``store``,
    the alerts and the rules that each matches are kept in the shared working folder,
    so that several readers of the matches cost one pass.  With
    windowless rules there are also ``_arrival_ms`` and ``_data``: their
    matches' whole alert, except its arrival time, as JSON without nulls, or the
    JSON text in the column ``payload``."""
    readers = {}
    for r in rules:
        texts = [m.expr for m in r.measures] + [m.where for m in r.measures]
        if r.fold is not None:
            texts += [r.fold.init, r.fold.step]
        for c in referenced_columns(texts, alerts.columns):
            readers.setdefault(c, set()).add(r.rule_id)
    used = [c for c in alerts.columns if c in readers and c != seq]
    keep = [seq, *[c for c in extra if c not in used and c != seq], *used]
    windowless = any(not r.windowed for r in rules)
    event = F.struct(*[c for c in alerts.columns if c != arrival])
    if as_of or windowless:
        alerts = alerts.withColumn("_arrival_ms", arrival_millis(alerts, arrival))
    if windowless:
        alerts = alerts.withColumn("_event", event if payload is None else F.col(payload))
        keep += ["_arrival_ms", "_event"]

    def listed(tested: DataFrame) -> DataFrame:
        if store:
            tested = staged(tested, "matches")
        if windowless and payload is None:
            # Written as text once an alert, however many rules match it.
            tested = tested.withColumn("_event", F.to_json("_event"))
        return tested

    matches = fanout(alerts, rules, keep=keep, arrival_ms="_arrival_ms" if as_of else None, listed=listed)
    if windowless:
        matches = matches.withColumn("_data", F.when(~F.col("windowed"), F.col("_event"))).drop("_event")
    if lean:
        matches = matches.withColumns({c: F.when(F.col("rule_id").isin(sorted(readers[c])), F.col(c))
                                       for c in used if c not in extra})
    return matches


def passthrough_results(matches: DataFrame, *, seq: str = "arrival_seq",
                        clock: Optional[Column] = None) -> DataFrame:
    """Windowless path: every match is a result at once.

    ``start_ms`` and ``end_ms`` both equal the clock: the alert's arrival time
    in batch, or a Column such as the trigger's processing time in streaming.
    """
    stamp = (F.col("_arrival_ms") if clock is None else clock).cast("bigint")
    return matches.where(~F.col("windowed")).select(
        "rule_id", "version", "key", F.col(seq).alias("opener_seq"), stamp.alias("start_ms"),
        stamp.alias("end_ms"), F.lit(1).cast("bigint").alias("match_count"), F.col("_data").alias("data"))


def passthrough_matches(alerts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Results of the windowless rules alone."""
    return passthrough_results(rule_matches(alerts, [r for r in rules if not r.windowed]))


def windowed_matches(alerts: DataFrame, rules: Sequence[Rule], *, seq: str = "arrival_seq",
                     arrival: str = "recv_ts", as_of: bool = False,
                     extra: Sequence[str] = ()) -> DataFrame:
    """Matches of the windowed rules alone.  Rows keep a NULL time ``t``
    (callers decide what to do)."""
    return rule_matches(alerts, [r for r in rules if r.windowed], seq=seq, arrival=arrival,
                        as_of=as_of, extra=extra)


def assigned_matches(timed: DataFrame, *, seq: str = "arrival_seq", mode: str = "event_time",
                     delay_ms: int = DEFAULT_DELAY_MS, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Windowed matches whose time is not NULL, each with its window.  ``timed`` is
    read several times."""
    hot = staged(hot_groups(timed, hot_rows), "hot")
    if hot.isEmpty():
        hot = None
    if mode == "arrival":
        timed = with_watermark(timed, "t", seq, delay_ms)
        if hot is not None:
            # Splitting reads these rows several times.
            timed = staged(timed, "watermarked")
    return assign_windows(timed, mode, seq=seq, hot=hot)


def window_rows(timed: DataFrame, rules: Sequence[Rule], checker: ExpressionChecker, *,
                seq: str = "arrival_seq", mode: str = "event_time",
                delay_ms: int = DEFAULT_DELAY_MS, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Windows from windowed matches whose time is not NULL; see :func:`evaluate`."""
    assigned = assigned_matches(timed, seq=seq, mode=mode, delay_ms=delay_ms, hot_rows=hot_rows)
    return window_results(assigned, rules, checker, order=(seq,) if mode == "arrival" else ("t", seq), seq=seq)


def max_length_sql(rules: Sequence[Rule]) -> Optional[str]:
    """SQL giving each match the longest window length among its rule's
    versions (a gap that long always separates two windows)."""
    longest = {}
    for r in rules:
        if r.windowed:
            longest[r.rule_id] = max(longest.get(r.rule_id, 0), r.length_ms)
    if not longest:
        return None
    return "CASE rule_id " + " ".join(f"WHEN {k} THEN {v}" for k, v in sorted(longest.items())) + \
        " END"


def evaluate(alerts: DataFrame, rules: Sequence[Rule], mode: str = "event_time", *,
             seq: str = "arrival_seq", arrival: str = "recv_ts", as_of: bool = False,
             delay_ms: int = DEFAULT_DELAY_MS, schema: Optional[T.StructType] = None,
             hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Run ``rules`` over ``alerts``.

    Where a windowed rule shares the pass with others, the alerts are tested by the
    call itself and kept in the session's shared working folder.  Keys with at
    least ``hot_rows`` matches of a rule are scanned by several tasks.

    ``seq`` names the arrival-sequence column (unique per alert), ``arrival``
    the arrival-time column.  With ``as_of`` each rule version only sees
    alerts that arrived in its [from_ms, to_ms) range, and a window keeps the
    length and measures of the version that opened it.

    Result columns: rule_id, version, key, opener_seq, start_ms, end_ms,
    match_count, data; in ``arrival`` mode also fire_ms and closed.

    Where an alert has a value that a rule's expression cannot handle, that
    expression is NULL for that alert; other alerts and rules are not affected.
    """
    with null_on_error(alerts.sparkSession):
        return _evaluate(alerts, rules, mode, seq, arrival, as_of, delay_ms, schema, hot_rows)


def _evaluate(alerts, rules, mode, seq, arrival, as_of, delay_ms, schema, hot_rows) -> DataFrame:
    spark = alerts.sparkSession
    windowed = [r for r in rules if r.windowed]
    if not rules:
        return spark.createDataFrame([], result_type(mode))
    # Both paths, the hot groups and the watermark all read the matches.  Those of a
    # single rule are found again by a narrow scan with its filter pushed.
    matches = rule_matches(alerts, rules, seq=seq, arrival=arrival, as_of=as_of,
                           store=bool(windowed) and len(rules) > 1)
    fire_ms = (F.floor(F.col("end_ms") / 1000).cast("bigint") * 1000).alias("fire_ms")
    parts = []
    if len(windowed) < len(rules):
        now = passthrough_results(matches, seq=seq)
        parts.append(now.select(*RESULT_COLUMNS, fire_ms, F.lit(True).alias("closed"))
                     if mode == "arrival" else now)
    if windowed:
        timed = matches.where(F.col("windowed") & F.col("t").isNotNull()).drop("_arrival_ms", "_data")
        checker = ExpressionChecker(spark, schema or alerts.schema)
        windows = window_rows(timed, windowed, checker, seq=seq, mode=mode, delay_ms=delay_ms,
                              hot_rows=hot_rows)
        if mode == "arrival":
            final_wm = timed.agg(F.max("t")).scalar() - F.lit(delay_ms + 1)
            closed = F.coalesce(F.col("close_ms") <= final_wm, F.lit(False)).alias("closed")
            parts.append(windows.select(*RESULT_COLUMNS, fire_ms, closed))
        else:
            parts.append(windows.select(*RESULT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def result_type(mode: str) -> T.StructType:
    """Schema of :func:`evaluate`'s result in ``mode``."""
    if mode != "arrival":
        return RESULT_SCHEMA
    return T.StructType(RESULT_SCHEMA.fields + [T.StructField("fire_ms", T.LongType()),
                                                T.StructField("closed", T.BooleanType())])
