"""Helpers that avoid repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def prevent_pushdown(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It does not push a filter below the generator that produces its input.
    """
    return explode(array(expr))


def let_bind(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once however often ``body`` references it."""
    return transform(array(expr), body)[0]
