"""The rule changelog: decode, validate and version rule commands.

Rule commands are JSON documents in an append-only log ordered by ``seq``::

    {"type": "add" | "remove", "id": INT, "key": COLUMN, "filter": SQL,
     "window": {"time": MINUTES, "time_field": COLUMN,
                "measures": [{"name", "op", "expr", "where"}, ...]
                | "fold": {"name", "init", "step"}}}

``add`` creates or replaces rule ``id`` (its ``seq`` becomes the version),
``remove`` retires it.  A command that fails validation is kept in the log
with a reason but changes nothing, so the previous version stays in force.

The log is the control plane of the detector: it holds hundreds of rows, not
billions, so validation runs on the driver where Spark can analyze each
expression against the event schema.  Everything else here is DataFrame code.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions.jsonvals import int_member, json_kind, json_verdict, string_member
from tripwire.schemas import ALERT_LOG_SCHEMA

# Aggregation operators a windowed rule may declare for its measures.
MEASURE_OPS = ("count", "sum", "min", "max", "avg", "first", "last", "collect_set")

# Reject reasons, in the order they are checked.
REASONS = ("not_json", "not_object", "bad_type", "bad_id", "bad_key", "bad_filter",
           "legacy_function", "bad_window")

MEASURE_TYPE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("expr", T.StringType()),
    T.StructField("where", T.StringType()),
]))

FOLD_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("init", T.StringType()),
    T.StructField("step", T.StringType()),
])

DECODED_COLUMNS = ["rule_id", "version", "key", "filter", "window_minutes", "time_field"]


def decode_commands(rule_log: DataFrame) -> DataFrame:
    """Typed fields of every command; members of the wrong JSON type are NULL.

    Columns: the rule_log columns, ``verdict`` (NULL for a JSON object, else
    the reject reason), ``type``, ``rule_id``, ``key``, ``filter``,
    ``window_minutes``, ``time_field``, ``measure_names``, ``has_window``,
    ``has_fold``, ``has_function``, ``measures`` and ``fold``.
    """
    v = F.try_parse_json("command")
    verdict = json_verdict(F.col("command"))
    window_kind = json_kind(F.col("_v"), "$.window")
    fold_kind = json_kind(F.col("_v"), "$.window.fold")
    function_kind = json_kind(F.col("_v"), "$.window.function")
    measures_v = F.call_function("try_variant_get", F.col("_v"), F.lit("$.window.measures"),
                                 F.lit("array<variant>"))

    def elem_string(m, field):
        path = F.lit(f"$.{field}")
        return F.when(F.schema_of_variant(F.call_function("variant_get", m, path)) == "STRING",
                      F.call_function("try_variant_get", m, path, F.lit("string")))

    # A window that is there must be right, so one that is no object is kept
    # and found to lack a length.
    has_window = F.coalesce(window_kind != "VOID", F.lit(False))
    decoded = (rule_log
               .withColumn("verdict", verdict)
               .withColumn("_v", F.when(F.col("verdict").isNull(), v))
               .select(
                   *rule_log.columns,
                   "verdict",
                   string_member(F.col("_v"), "$.type").alias("type"),
                   int_member(F.col("_v"), "$.id").alias("rule_id"),
                   json_kind(F.col("_v"), "$.id").alias("id_kind"),
                   string_member(F.col("_v"), "$.key").alias("key"),
                   string_member(F.col("_v"), "$.filter").alias("filter"),
                   F.when(has_window, int_member(F.col("_v"), "$.window.time")).alias("window_minutes"),
                   F.when(has_window, string_member(F.col("_v"), "$.window.time_field")).alias("time_field"),
                   F.when(has_window, F.transform(measures_v, lambda m: elem_string(m, "name")))
                    .alias("measure_names"),
                   F.coalesce(has_window, F.lit(False)).alias("has_window"),
                   F.coalesce(has_window & fold_kind.isNotNull() & (fold_kind != "VOID"),
                              F.lit(False)).alias("has_fold"),
                   F.coalesce(has_window & function_kind.isNotNull() & (function_kind != "VOID"),
                              F.lit(False)).alias("has_function"),
                   F.when(has_window, F.transform(measures_v, lambda m: F.struct(
                       elem_string(m, "name").alias("name"), elem_string(m, "op").alias("op"),
                       elem_string(m, "expr").alias("expr"), elem_string(m, "where").alias("where"))))
                    .alias("measures"),
                   F.when(has_window & fold_kind.startswith("OBJECT"), F.struct(
                       string_member(F.col("_v"), "$.window.fold.name").alias("name"),
                       string_member(F.col("_v"), "$.window.fold.init").alias("init"),
                       string_member(F.col("_v"), "$.window.fold.step").alias("step")))
                    .alias("fold"),
               ))
    return decoded


def command_columns(decoded: DataFrame) -> DataFrame:
    """The audit view of decoded commands that are JSON objects."""
    return (decoded.where(F.col("verdict").isNull())
            .select("seq", "type", "rule_id", "key", "filter", "window_minutes", "time_field",
                    "measure_names", "has_fold", "has_function"))


_TYPE_CACHE = {}


class ExpressionChecker:
    """Analyzes rule expressions against an event schema without reading data.

    Many expressions are analyzed in one plan; a batch that fails analysis is
    split in halves until the bad expressions are isolated, so a log of
    mostly valid rules costs a handful of analyses.  Results are cached per
    schema and expression text.
    """

    def __init__(self, spark: SparkSession, schema: T.StructType = ALERT_LOG_SCHEMA):
        self.schema = schema
        self.empty = spark.createDataFrame([], schema)
        self.columns = {f.name: f.dataType for f in schema.fields}
        self._cache = _TYPE_CACHE.setdefault(schema.json(), {})

    def _analyze(self, texts: list) -> None:
        if not texts:
            return
        try:
            df = self.empty.select(*[F.expr(t).alias(f"c{i}") for i, t in enumerate(texts)])
            kind = df._jdf.queryExecution().analyzed().getClass().getSimpleName()
            if kind != "Project":
                raise ValueError(kind)
            for i, t in enumerate(texts):
                self._cache[t] = df.schema[f"c{i}"].dataType
        except Exception:
            if len(texts) == 1:
                self._cache[texts[0]] = None
                return
            half = len(texts) // 2
            self._analyze(texts[:half])
            self._analyze(texts[half:])

    def prime(self, texts) -> None:
        """Analyze many expression texts at once."""
        todo = sorted({t for t in texts if t and t.strip() and t not in self._cache})
        self._analyze(todo)

    def value_type(self, text: Optional[str]) -> Optional[T.DataType]:
        """The type of a row-level expression, or None when it is not one."""
        if text is None or not text.strip():
            return None
        if text not in self._cache:
            self._analyze([text])
        return self._cache[text]

    def is_boolean(self, text: Optional[str]) -> bool:
        return isinstance(self.value_type(text), T.BooleanType)

    @staticmethod
    def fold_text(init: str, step: str) -> str:
        return f"aggregate(array(struct(*)), {init}, (acc, e) -> {step})"

    def fold_type(self, init: Optional[str], step: Optional[str]) -> Optional[T.DataType]:
        if not init or not step:
            return None
        return self.value_type(self.fold_text(init, step))

    def is_column(self, name: Optional[str]) -> bool:
        return name is not None and name in self.columns

    def is_long_column(self, name: Optional[str]) -> bool:
        return name is not None and isinstance(self.columns.get(name), T.LongType)


def _check_measures(checker: ExpressionChecker, measures) -> bool:
    if not measures:
        return False
    names = [m["name"] for m in measures]
    if any(n is None for n in names) or len(set(names)) != len(names):
        return False
    for m in measures:
        if m["op"] not in MEASURE_OPS:
            return False
        if checker.value_type(m["expr"]) is None:
            return False
        if m["where"] is not None and not checker.is_boolean(m["where"]):
            return False
    return True


def command_reason(checker: ExpressionChecker, row) -> Optional[str]:
    """The first failing check of one decoded command, or None if accepted."""
    if row["verdict"] is not None:
        return row["verdict"]
    if row["type"] not in ("add", "remove"):
        return "bad_type"
    if row["id_kind"] not in ("BIGINT", "INT", "SMALLINT", "TINYINT") or row["rule_id"] is None:
        return "bad_id"
    if row["type"] == "remove":
        return None
    if not checker.is_column(row["key"]):
        return "bad_key"
    if not checker.is_boolean(row["filter"]):
        return "bad_filter"
    if row["has_function"]:
        return "legacy_function"
    if row["has_window"]:
        minutes = row["window_minutes"]
        if minutes is None or minutes < 1 or not checker.is_long_column(row["time_field"]):
            return "bad_window"
        measures = row["measures"]
        fold = row["fold"]
        measures_ok = _check_measures(checker, measures)
        fold_ok = fold is not None and fold["name"] is not None and \
            checker.fold_type(fold["init"], fold["step"]) is not None
        if not (measures_ok or fold_ok):
            return "bad_window"
    return None


INGEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("effective_ms", T.LongType()),
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("filter", T.StringType()),
    T.StructField("window_minutes", T.IntegerType()),
    T.StructField("time_field", T.StringType()),
    T.StructField("measures", MEASURE_TYPE),
    T.StructField("fold", FOLD_TYPE),
])


def ingest(rule_log: DataFrame, event_schema: T.StructType = ALERT_LOG_SCHEMA) -> DataFrame:
    """Validate every command; one row per command with accepted and reason.

    Measures and folds are kept only on windowed adds; a windowless add has
    NULL window fields.
    """
    spark = rule_log.sparkSession
    checker = ExpressionChecker(spark, event_schema)
    decoded = decode_commands(rule_log)
    rows = decoded.drop("command").collect()
    texts = []
    for r in rows:
        texts.append(r["filter"])
        for m in r["measures"] or []:
            texts += [m["expr"], m["where"]]
        if r["fold"] is not None and r["fold"]["init"] and r["fold"]["step"]:
            texts.append(checker.fold_text(r["fold"]["init"], r["fold"]["step"]))
    checker.prime(texts)
    out = []
    for r in rows:
        reason = command_reason(checker, r)
        window = r["has_window"]
        measures = None
        fold = None
        if window and reason is None:
            if _check_measures(checker, r["measures"]):
                measures = [dict(m.asDict()) for m in r["measures"]]
            else:
                fold = r["fold"].asDict()
        out.append((r["seq"], r["effective_ms"], r["rule_id"], r["type"], reason is None, reason,
                    r["key"], r["filter"],
                    r["window_minutes"] if window else None,
                    r["time_field"] if window else None,
                    measures, fold))
    return spark.createDataFrame(out, INGEST_SCHEMA)


def _accepted(ingested: DataFrame) -> DataFrame:
    return ingested.where(F.col("accepted"))


def _definition(df: DataFrame) -> DataFrame:
    return df.select(
        "rule_id", F.col("seq").alias("version"), "key", "filter", "window_minutes", "time_field",
        "measures", "fold")


def upsert(ingested: DataFrame) -> DataFrame:
    """Latest accepted add per id (removes ignored); version is its seq."""
    adds = _accepted(ingested).where(F.col("type") == "add")
    latest = adds.groupBy("rule_id").agg(F.max_by(F.struct(*adds.columns), "seq").alias("r"))
    return _definition(latest.select("r.*"))


def active(ingested: DataFrame) -> DataFrame:
    """The rule set after all commands: ids whose latest accepted command is an add."""
    acc = _accepted(ingested)
    latest = acc.groupBy("rule_id").agg(F.max_by(F.struct(*acc.columns), "seq").alias("r"))
    return _definition(latest.select("r.*").where(F.col("type") == "add"))


def version_ranges(ingested: DataFrame) -> DataFrame:
    """Each accepted add with the arrival-time range [from_ms, to_ms) it is in
    force; the next accepted add or remove of the same id ends it."""
    acc = _accepted(ingested)
    w = Window.partitionBy("rule_id").orderBy("seq")
    ranged = (acc.withColumn("to_ms", F.lead("effective_ms").over(w))
              .withColumn("ended_by", F.lead("type").over(w))
              .where(F.col("type") == "add"))
    return ranged.select("rule_id", F.col("seq").alias("version"),
                         F.col("effective_ms").alias("from_ms"), "to_ms", "ended_by",
                         "key", "filter", "window_minutes", "time_field", "measures", "fold")


def as_of(ingested: DataFrame, at_ms: int) -> DataFrame:
    """The rule set in force at arrival time ``at_ms``."""
    ranges = version_ranges(ingested)
    live = ranges.where((F.col("from_ms") <= F.lit(at_ms)) &
                        (F.col("to_ms").isNull() | (F.lit(at_ms) < F.col("to_ms"))))
    best = live.groupBy("rule_id").agg(F.max_by(F.struct(*live.columns), "version").alias("r"))
    return best.select("r.*").select("rule_id", "version", "key", "filter", "window_minutes",
                                     "time_field", "measures", "fold")


# --------------------------------------------------------------------------
# Compiled rules on the driver


@dataclass(frozen=True)
class Measure:
    name: str
    op: str
    expr: str
    where: Optional[str] = None


@dataclass(frozen=True)
class Fold:
    name: str
    init: str
    step: str


@dataclass(frozen=True)
class Rule:
    """One version of a detection rule.

    ``from_ms``/``to_ms`` bound the arrival times the version applies to;
    both None means it applies to every alert.
    """
    rule_id: int
    version: int
    key: str
    filter: str
    window_minutes: Optional[int] = None
    time_field: Optional[str] = None
    measures: tuple = ()
    fold: Optional[Fold] = None
    from_ms: Optional[int] = None
    to_ms: Optional[int] = None

    @property
    def windowed(self) -> bool:
        return self.window_minutes is not None

    @property
    def length_ms(self) -> Optional[int]:
        return None if self.window_minutes is None else int(self.window_minutes) * 60000


def rules_from_rows(rows: Iterable) -> list:
    """Turn rows of a rule-set DataFrame into :class:`Rule` objects."""
    out = []
    for r in rows:
        d = r.asDict(recursive=True)
        measures = tuple(Measure(m["name"], m["op"], m["expr"], m.get("where"))
                         for m in (d.get("measures") or []))
        fold = d.get("fold")
        out.append(Rule(
            rule_id=int(d["rule_id"]), version=int(d["version"]), key=d["key"], filter=d["filter"],
            window_minutes=d.get("window_minutes"), time_field=d.get("time_field"),
            measures=measures,
            fold=Fold(fold["name"], fold["init"], fold["step"]) if fold else None,
            from_ms=d.get("from_ms"), to_ms=d.get("to_ms")))
    return sorted(out, key=lambda r: (r.rule_id, r.version))


def collect_rules(rule_set: DataFrame) -> list:
    """Collect a (small, bounded) rule-set DataFrame as :class:`Rule` objects."""
    return rules_from_rows(rule_set.collect())


def validate_rules(spark: SparkSession, rules: list, schema: T.StructType) -> tuple:
    """Split rules into those valid over ``schema`` and (rule, reason) rejects."""
    checker = ExpressionChecker(spark, schema)
    ok, skipped = [], []
    for r in rules:
        if not checker.is_column(r.key):
            skipped.append((r, "bad_key"))
        elif not checker.is_boolean(r.filter):
            skipped.append((r, "bad_filter"))
        elif r.windowed and (not checker.is_long_column(r.time_field) or (
                r.measures and not _check_measures(checker, [m.__dict__ for m in r.measures])) or (
                r.fold is not None and checker.fold_type(r.fold.init, r.fold.step) is None)):
            skipped.append((r, "bad_window"))
        else:
            ok.append(r)
    return ok, skipped
