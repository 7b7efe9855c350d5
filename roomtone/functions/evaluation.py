"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however often it is referenced downstream.

    Predicate pushdown inlines a column's expression into every filter pushed past the projection,
    so a filter on three parsed fields would parse each row four times. Spark does not inline
    generators, so exploding a one-element array acts as a no-op optimization barrier.
    """
    return explode(array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once even if array lambdas in the body use it."""
    return transform(array(expr), lambda x: body(x))[0]
