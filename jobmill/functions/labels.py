"""Display labels for counts, percentages and currency. Null values produce null labels."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. '12,340'."""
    return format_number(count, 0)


def share_label(share: Column) -> Column:
    """Format a fraction as a percentage, e.g. '10.00%'."""
    return concat(format_number(share * 100, 2), lit("%"))


def money_label(amount: Column, decimals: int = 2) -> Column:
    """Format an amount as currency, e.g. '$4,500.00'."""
    return concat(lit("$"), format_number(amount, decimals))


def format_with_detail(label: Column, detail: Column) -> Column:
    """Append a detail in parentheses to a label, e.g. '1,234 (10.00%)'."""
    return concat(label.cast("string"), lit(" ("), detail.cast("string"), lit(")"))
