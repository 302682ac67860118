"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference.
    The optimiser never inlines generator output, so ``explode`` acts as a barrier.
    """
    return explode(array(value))
