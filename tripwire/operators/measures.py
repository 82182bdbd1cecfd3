"""Window measures and folds: one result row per window.

A windowed rule declares named measures ``{name, op, expr, where}`` with
``op`` in count, sum, min, max, avg, first, last, collect_set, or one ordered
fold ``{name, init, step}`` written as Spark SQL over ``acc`` and ``e``.

All rules are aggregated by a single ``groupBy`` whose width does not depend
on the number of rules: measure *j* of every rule shares slot *j*, and a slot
holds one typed column per value family (integral, fractional, text, truth value, nested).  Each
match fills the slots from its window's opener version, so a window keeps
the measures it was opened with even when its rule is replaced meanwhile.
Every aggregate used supports map-side partial aggregation, and the rows of a
window all sit in the partition the window scan put them in, so the shuffle
after the combine carries about one partial row per window.

Expressions are generated as SQL text, one call per column, so planning cost
stays flat as rules are added.
"""

from __future__ import annotations

import zlib
from typing import Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions.tolerant import may_overflow, tolerant
from tripwire.operators.anchored import group_order
from tripwire.operators.fanout import quote_name, referenced_columns, sql_string
from tripwire.plans.rulelog import ExpressionChecker, Rule
from tripwire.session import compile_in_parts, null_on_error

_FAMILIES = {"l": "BIGINT", "d": "DOUBLE", "s": "STRING", "b": "BOOLEAN", "v": "VARIANT"}


def value_family(dtype: Optional[T.DataType], op: str) -> str:
    """The kind of column that holds a measure's values.  Truth values keep
    their type unless they are summed, and nested values where one is picked."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "l"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "d"
    if isinstance(dtype, T.BooleanType) and op not in ("sum", "avg"):
        return "b"
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        if op in ("first", "last"):
            return "v"
        if op in ("min", "max", "collect_set") and "map<" not in dtype.simpleString():
            # Compared as what they are: a family for each nested type.
            return f"n{zlib.crc32(dtype.simpleString().encode()):08x}"
    return "s"


def switch_sql(selector: str, branches: list) -> str:
    """SQL choosing the value whose integer key equals ``selector`` (NULL when
    none does), as a balanced tree of comparisons: each row pays a number of
    comparisons logarithmic, not linear, in the number of rules."""
    branches = sorted(branches, key=lambda kv: kv[0])
    if not branches:
        return "NULL"
    if len(branches) <= 4:
        return "CASE " + " ".join(f"WHEN {selector} = {k} THEN {v}" for k, v in branches) + " END"
    mid = len(branches) // 2
    return (f"CASE WHEN {selector} < {branches[mid][0]} THEN {switch_sql(selector, branches[:mid])} "
            f"ELSE {switch_sql(selector, branches[mid:])} END")


def _case_sql(branches: list) -> str:
    return switch_sql("_ms", branches)


def window_results(assigned: DataFrame, rules: Sequence[Rule], checker: ExpressionChecker,
                   order: Sequence[str] = ("t", "seq"), seq: str = "seq") -> DataFrame:
    """Aggregate assigned matches (see :func:`assign_windows`) into windows.

    Returns rule_id, version (the opener's), key, opener_seq, start_ms,
    end_ms, close_ms, match_count and data (JSON text of the non-null
    measures by name, ``{}`` when none, or ``{fold name: value}``).
    ``order`` decides first/last and the fold order.  A measure is NULL for a
    match with a value that it cannot handle, and a sum that overflows is NULL.
    """
    compile_in_parts(assigned.sparkSession)
    with null_on_error(assigned.sparkSession):
        return _window_results(assigned, rules, checker, order)


def _window_results(assigned: DataFrame, rules: Sequence[Rule], checker: ExpressionChecker,
                    order: Sequence[str]) -> DataFrame:
    catalog = [r for r in rules if r.windowed]
    ids = {(r.rule_id, r.version): i for i, r in enumerate(catalog)}
    checker.prime([m.expr for r in catalog for m in r.measures] +
                  [m.where for r in catalog for m in r.measures])
    if ids:
        by_rule = {}
        for (rid, ver), i in ids.items():
            by_rule.setdefault(rid, []).append((ver, str(i)))
        ms_sql = switch_sql("rule_id", [(rid, switch_sql("opener_version", vs))
                                        for rid, vs in by_rule.items()])
    else:
        ms_sql = "CAST(NULL AS INT)"
    # Texts with arithmetic are columns of their own, in which it may fail.
    guarded = {}
    for r in catalog:
        for text in [t for m in r.measures for t in (m.expr, m.where) if t and may_overflow(t)]:
            guarded.setdefault(text, f"_x{len(guarded)}")
    df = assigned.withColumn("_ms", F.expr(ms_sql))
    if guarded:
        df = df.withColumns({c: tolerant(df.sparkSession, t) for t, c in guarded.items()})
    ordering_sql = "named_struct(" + ", ".join(f"'{c}', {quote_name(c)}" for c in order) + ")"

    width = max([len(r.measures) for r in catalog] + [0])
    families = {}
    slot_cols = []
    for j in range(width):
        quals, vals = [], {}
        for r in catalog:
            if j >= len(r.measures):
                continue
            m = r.measures[j]
            i = ids[(r.rule_id, r.version)]
            expr, where = guarded.get(m.expr, m.expr), guarded.get(m.where, m.where)
            q = f"(({expr}) IS NOT NULL)"
            if where:
                q += f" AND coalesce(({where}), false)"
            quals.append((i, q))
            fam = value_family(checker.value_type(m.expr), m.op)
            families[(i, j)] = fam
            vals.setdefault(fam, []).append((i, f"to_variant_object({expr})" if fam == "v" else f"({expr})"
                                             if fam not in _FAMILIES else f"CAST(({expr}) AS {_FAMILIES[fam]})"))
        slot_cols.append(F.expr(_case_sql(quals)).alias(f"_w{j}"))
        for fam, branches in vals.items():
            slot_cols.append(F.expr(_case_sql(branches)).alias(f"_m{j}{fam}"))

    folds = [r for r in catalog if r.fold is not None and not r.measures]
    fold_cols = []
    if folds:
        names = [f.name for f in checker.schema.fields]
        used = referenced_columns([r.fold.init for r in folds] + [r.fold.step for r in folds], names)
        e = ("named_struct(" + ", ".join(f"'{c}', {quote_name(c)}" for c in used) + ")") if used \
            else "named_struct('_none', NULL)"
        fold_ids = ", ".join(str(ids[(r.rule_id, r.version)]) for r in folds)
        fold_cols.append(F.expr(f"CASE WHEN _ms IN ({fold_ids}) THEN "
                                f"named_struct('o', {ordering_sql}, 'e', {e}) END").alias("_fold"))

    # Windows come sorted by this number and their start.  With these first, Spark sorts
    # partial results by comparing numbers, most of which are in order already.
    prepared = df.select(group_order("rule_id", "key").alias("_group"), "rule_id", "key", "opener_seq", "opener_version", "start_ms", "end_ms",
                         "close_ms", "_ms", F.expr(ordering_sql).alias("_ord"), *slot_cols,
                         *fold_cols)

    aggs = ["count(1) AS match_count"]
    needed = {}
    for r in catalog:
        i = ids[(r.rule_id, r.version)]
        for j, m in enumerate(r.measures):
            needed.setdefault(j, set()).add((m.op, families[(i, j)]))
    for j, pairs in sorted(needed.items()):
        aggs.append(f"count_if(coalesce(_w{j}, false)) AS _cnt{j}")
        for op, fam in sorted(pairs):
            m = f"CASE WHEN _w{j} THEN _m{j}{fam} END"
            name = f"_{op}{j}{fam}"
            if op in ("sum", "min", "max", "avg"):
                aggs.append(f"{'try_sum' if op == 'sum' else op}({m}) AS {name}")
            elif op == "first":
                aggs.append(f"min_by(_m{j}{fam}, CASE WHEN _w{j} THEN _ord END) AS {name}")
            elif op == "last":
                aggs.append(f"max_by(_m{j}{fam}, CASE WHEN _w{j} THEN _ord END) AS {name}")
            elif op == "collect_set":
                aggs.append(f"array_sort(collect_set({m})) AS {name}")
    if fold_cols:
        aggs.append("collect_list(_fold) AS _folded")

    grouped = prepared.groupBy("_group", "start_ms", "opener_seq", "rule_id", "key", "opener_version",
                               "end_ms", "close_ms", "_ms").agg(*[F.expr(a) for a in aggs])

    data_branches, folded = [], {}
    for r in catalog:
        i = ids[(r.rule_id, r.version)]
        if r.fold is not None and not r.measures:
            value = (f"aggregate(transform(array_sort(_folded), x -> x.e), {r.fold.init}, "
                     f"(acc, e) -> {r.fold.step})")
            folded[f"_f{i}"] = tolerant(grouped.sparkSession, f"CASE WHEN _ms = {i} THEN {value} END")
            data_branches.append((i, f"to_json(named_struct({sql_string(r.fold.name)}, _f{i}))"))
            continue
        entries = []
        for j, m in enumerate(r.measures):
            fam = families[(i, j)]
            if m.op == "count":
                value = f"nullif(_cnt{j}, 0)"
            elif m.op == "collect_set":
                value = f"CASE WHEN size(_collect_set{j}{fam}) > 0 THEN _collect_set{j}{fam} END"
            else:
                value = f"_{m.op}{j}{fam}"
            as_variant = f"to_variant_object({value})" if fam.startswith("n") else f"CAST({value} AS VARIANT)"
            entries.append(f"named_struct('k', {sql_string(m.name)}, 'v', {as_variant})")
        data_branches.append(
            (i, "to_json(map_from_entries(filter(array(" + ", ".join(entries) +
             "), x -> x.v IS NOT NULL)))" if entries else "'{}'"))
    data = F.expr(_case_sql(data_branches))
    return (grouped.withColumns(folded) if folded else grouped).select("rule_id", F.col("opener_version").alias("version"), "key", "opener_seq",
                          "start_ms", "end_ms", "close_ms", "match_count",
                          data.cast("string").alias("data"))
