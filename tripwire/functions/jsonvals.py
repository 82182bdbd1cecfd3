"""JSON helpers for untyped messages and rule commands.

Spark's JSON readers are lenient: they stop after the first value and ignore
whatever follows it.  Deciding whether a message is *strict* JSON therefore
uses a small Arrow-batched helper (``json_verdict``); everything else --
decoding members, typing values -- stays in Spark's VARIANT functions.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _pairs_without_repeats(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise ValueError("repeated key")
        seen.add(k)
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


def classify_json_text(text):
    """Return None for a strict JSON object, else the reject reason."""
    if text is None or text == "":
        return NOT_JSON
    try:
        value = json.loads(text, object_pairs_hook=_pairs_without_repeats,
                           parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return NOT_JSON
    return None if isinstance(value, dict) else NOT_OBJECT


@F.pandas_udf(T.StringType())
def json_verdict(texts: pd.Series) -> pd.Series:
    """NULL when the text is a strict JSON object (RFC 8259, no repeated key
    at any level), else ``not_json`` or ``not_object``."""
    return pd.Series([classify_json_text(t) for t in texts], index=texts.index, dtype=object)


def member(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL NULL when the member is missing."""
    return F.call_function("variant_get", v, F.lit(path))


def json_kind(v: Column, path: str) -> Column:
    """The JSON type name of a member (STRING, BIGINT, OBJECT<...>, VOID...)."""
    return F.schema_of_variant(member(v, path))


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit(path), F.lit(type_name))


def string_member(v: Column, path: str) -> Column:
    """The member's text when it is a JSON string, else NULL."""
    return F.when(json_kind(v, path) == "STRING", _get(v, path, "string"))


def int_member(v: Column, path: str) -> Column:
    """The member when it is a JSON integer within INT range, else NULL."""
    return F.when(json_kind(v, path).isin(*_INTEGER_TYPES), _get(v, path, "int"))


def long_member(v: Column, path: str) -> Column:
    """The member when it is a JSON integer within BIGINT range, else NULL."""
    return F.when(json_kind(v, path).isin(*_INTEGER_TYPES), _get(v, path, "bigint"))


def epoch_member(v: Column, path: str) -> Column:
    """Lenient epoch-ms reading of a member.

    Integers are kept, numbers with a fraction are truncated toward zero,
    strings of only digits are converted, and anything else is NULL.
    """
    kind = json_kind(v, path)
    text = _get(v, path, "string")
    return (F.when(kind.isin(*_INTEGER_TYPES), _get(v, path, "bigint"))
            .when(kind.startswith("DECIMAL"), F.substring_index(text, ".", 1).try_cast("bigint"))
            .when(kind.isin("DOUBLE", "FLOAT"), _get(v, path, "double").try_cast("bigint"))
            .when((kind == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))
