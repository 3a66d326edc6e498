"""Let-binding for expensive subexpressions within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it.

    Spark does not eliminate common subexpressions inside higher-order functions, so a parse or a
    split would otherwise be recomputed for every reference and every array element.
    """
    return transform(array(value), func)[0]
