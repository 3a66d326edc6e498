"""Date expressions. The exports store dates as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, when, year


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format; return null for anything else."""
    return when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def iso_month(text: Column) -> Column:
    """Parse a date with `iso_date` and truncate it to the first day of the month."""
    return trunc(iso_date(text), "month")


def month_number(date: Column) -> Column:
    """Return a sequential month index, for window frames that span calendar months."""
    return year(date) * 12 + month(date)
