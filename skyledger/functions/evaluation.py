"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so it is evaluated once per row, however often downstream filters reference it.

    Predicate pushdown through a projection inlines the projected expression at every reference. Spark does not push
    such predicates through a generator, so exploding a single-element array blocks this without changing the result.
    """
    return explode(array(expr))
