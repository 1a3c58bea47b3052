"""Large literal arrays built in one call.

``F.lit(list)`` creates one expression per element through the JVM bridge,
which is slow for model-sized arrays. Writing the array as one SQL
expression parses it in a single call; the optimizer folds it to a literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values) -> Column:
    """``array<double>`` literal; values print exactly with ``repr``."""
    if not values:
        return F.expr("CAST(array() AS array<double>)")
    return F.expr("array(" + ",".join(f"{float(v)!r}D" for v in values) + ")")


def int_array(values) -> Column:
    if not values:
        return F.expr("CAST(array() AS array<int>)")
    return F.expr("array(" + ",".join(str(int(v)) for v in values) + ")")
