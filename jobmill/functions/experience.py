"""Bucket required years of experience into seniority levels and five-year bins."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, isnan, lit, when

# Inclusive upper bound, in years, of each bounded level.
LEVEL_LIMITS = {
    "No experience": 0,
    "0-2 years": 2,
    "3-5 years": 5,
    "6-8 years": 8,
    "9-10 years": 10,
    "11-15 years": 15,
    "16-20 years": 20,
    "21-30 years": 30,
}
TOP_LEVEL = "30+ years"
UNKNOWN_LEVEL = "Unknown"
LEVELS = (*LEVEL_LIMITS, TOP_LEVEL, UNKNOWN_LEVEL)

# Inclusive lower and upper bound, in years, of each histogram bin.
BIN_RANGES = (
    (0, 5),
    (6, 10),
    (11, 15),
    (16, 20),
    (21, 25),
    (26, 30),
    (31, 35),
    (36, 40),
)
OVERFLOW_BIN = "40+"


def experience_level(years: Column) -> Column:
    """Map years to a seniority level, rounding fractions up. Null or invalid years are Unknown."""
    level = when(years.isNull() | isnan(years) | (years <= -1), UNKNOWN_LEVEL)
    for label, max_years in LEVEL_LIMITS.items():
        level = level.when(years <= max_years, label)
    return level.otherwise(TOP_LEVEL)


def level_order(level: Column) -> Column:
    """Return the level's 1-based seniority rank, with Unknown last."""
    return array_position(lit(list(LEVELS)), level).cast("int")


def experience_bin(years: Column) -> Column:
    """Map years to a histogram bin. Unmatched values, even null or negative, get `OVERFLOW_BIN`."""
    labels = [
        when(years.between(lower, upper), f"{lower}-{upper}")
        for lower, upper in BIN_RANGES
    ]
    return coalesce(*labels, lit(OVERFLOW_BIN))
