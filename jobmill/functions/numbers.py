"""Error-tolerant parsing and arithmetic for numeric columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, rint, when
from pyspark.sql.types import BooleanType, DataType, FractionalType, IntegralType

# Stricter than a cast, which would also accept '5d', 'Infinity' and hexadecimal notation.
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
INTEGER_PATTERN = r"^[+-]?\d++\z"
BOOLEAN_PATTERN = r"^(?i:true|false)\z"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark would otherwise order it above every number."""
    return nanvl(number, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double; return null for anything else."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as a boolean or numeric `data_type`, returning null on failure.

    For other types, the string is returned unchanged. Integer types accept whole numbers in any
    notation, so '3.0' is 3 while '2.5' is null.
    """
    if isinstance(data_type, BooleanType):
        return when(text.rlike(BOOLEAN_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, IntegralType):
        number = text.try_cast("double")
        is_integer = text.rlike(NUMBER_PATTERN) & (number == rint(number))
        return when(is_integer, number.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return parse_number(text).cast(data_type)
    return text


def exceeds(left: Column, right: Column) -> Column:
    """Return `left > right`, or false when either side is null or NaN."""
    return coalesce(nan_to_null(left) > nan_to_null(right), lit(False))


def to_cents(amount: Column) -> Column:
    """Round the amount to two decimal places using half-even rounding."""
    return rint(amount * 100) / 100
