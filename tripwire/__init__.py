"""tripwire: detection rules as data, evaluated on Spark.

A rule is a row of a rule log: a Spark SQL predicate over alerts, the name of
the column that keys its state and, optionally, a fixed-length window that
opens on a key's first matching alert and collects declared measures or an
ordered fold.  Rules run together in one pass over an alert table (batch
backfill) or an alert stream (Structured Streaming) and produce one uniform
result shape.

Entry points:

* :func:`tripwire.engine.evaluate` -- run a rule set over a DataFrame of alerts.
* :mod:`tripwire.plans.rulelog` -- decode, validate and version rule commands.
* :mod:`tripwire.streaming` -- the continuous and incremental detectors.
* :mod:`tripwire.jobs` -- ready-made jobs over the standard table layout.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python workers need the functions this package hands to Arrow-batched
# operators even where the package is not installed on the workers, so they
# travel by value with the task instead of by module reference.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
