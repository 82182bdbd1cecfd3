"""Rule expressions that give NULL for a value that they cannot handle.

One text that is no number, or one sum that overflows, must not stop a pass over
all alerts and rules, nor make a rule match by a value that wrapped around.
Without ANSI rules, Spark returns NULL for most such values but lets whole numbers
wrap.  ``tolerant`` therefore also puts additions, subtractions, products and casts
into Spark's try mode, which the functions ``try_add`` and ``try_cast`` use.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ARITHMETIC = ("Add", "Subtract", "Multiply")


def may_overflow(text: str) -> bool:
    """Whether the text may hold arithmetic or casts (signs inside quotes count)."""
    return re.search(r"[-+*]|cast|::", text, re.IGNORECASE) is not None


def tolerant(spark: SparkSession, text: str) -> Column:
    """The Column of a SQL expression, with arithmetic and casts in try mode.  To be
    used under :func:`tripwire.session.null_on_error`."""
    if not may_overflow(text):
        return F.expr(text)
    jvm = spark.sparkContext._jvm
    nodes = jvm.org.apache.spark.sql.catalyst.expressions
    attempt = nodes.NumericEvalContext(nodes.EvalMode.TRY(), True)

    def rebuilt(node):
        children = node.children()
        old = [children.apply(i) for i in range(children.size())]
        if not old:
            return node
        new = [rebuilt(c) for c in old]
        kind = node.getClass().getSimpleName()
        if kind in _ARITHMETIC:
            return getattr(nodes, kind)(*new, attempt)
        if kind == "Cast":
            return nodes.Cast(new[0], node.dataType(), node.timeZoneId(), nodes.EvalMode.TRY())
        if all(a is b for a, b in zip(old, new, strict=True)):
            return node
        return node.withNewChildren(jvm.org.apache.spark.api.python.PythonUtils.toSeq(new))

    parsed = spark._jsparkSession.sessionState().sqlParser().parseExpression(text)
    column = F.lit(None)
    return type(column)(jvm.org.apache.spark.sql.classic.ExpressionUtils.column(rebuilt(parsed)))
