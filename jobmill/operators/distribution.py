"""Exact quantiles and other statistics for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory, and level and
industry are low-cardinality keys. This module first aggregates rows into a frequency table: one
weighted row per group and value. Each group is then split into narrow value ranges (bands) that
are ranked in parallel. Only one subtotal per band is shuffled to the group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

WEIGHT = "weight"

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Log-scale bands with a relative width of 0.1%: about 3,900 bands cover 1,000 to 50,000.
_BANDS_PER_LOG_UNIT = 1_000


def count_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Build a frequency table: one row per combination of `columns`, with its count as `weight`."""
    return df.groupBy(*columns).agg(count("*").alias(WEIGHT))


def rank_values(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank each row of a frequency table within its group. Nulls do not count toward ranks.

    Returns:
        The keys, the value and `weight`, plus `last_rank` (the group's cumulative value count
        up to and including this row, in ascending order), `group_size` and `group_sum`.
    """
    banded = counts.selectExpr(
        *keys,
        value_col,
        WEIGHT,
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_LOG_UNIT}) AS band",
        f"if({value_col} IS NULL, 0, {WEIGHT}) AS ranks",
    )
    subtotals = banded.groupBy(*keys, "band").agg(
        expr("sum(ranks) AS size"), expr(f"sum({value_col} * {WEIGHT}) AS amount")
    )

    # Start each band with a null-weight row holding its rank offset: the count of all lower bands.
    group_window = f"PARTITION BY {', '.join(keys) or 'NULL'} ORDER BY band"
    unbounded_window = (
        f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    band_offsets = subtotals.selectExpr(
        *keys,
        "band",
        f"sum(size) OVER ({group_window} ROWS UNBOUNDED PRECEDING) - size AS ranks",
        f"sum(size) OVER ({unbounded_window}) AS group_size",
        f"sum(amount) OVER ({unbounded_window}) AS group_sum",
    )

    band_keys = ", ".join([*keys, "band"])
    running_window = f"PARTITION BY {band_keys} ORDER BY {value_col}, {WEIGHT} ROWS UNBOUNDED PRECEDING"
    ranked = banded.unionByName(band_offsets, allowMissingColumns=True).selectExpr(
        *keys,
        value_col,
        WEIGHT,
        f"sum(ranks) OVER ({running_window}) AS last_rank",
        f"first(group_size) OVER ({running_window}) AS group_size",
        f"first(group_sum) OVER ({running_window}) AS group_sum",
    )
    return ranked.filter(f"{WEIGHT} IS NOT NULL")


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a group of `rank_values` rows to its quantile, interpolated at (n-1)*fraction."""
    position = f"((group_size - 1) * double({fraction}))"
    lower = f"min(if(last_rank > {position}, {value_col}, NULL))"
    upper = f"min(if(last_rank >= {position} + 1, {value_col}, NULL))"
    interpolated = f"{lower} + ({upper} - {lower}) * max({position} % 1)"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def describe(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quartiles: Sequence[str] = ("median",),
) -> DataFrame:
    """Compute exact summary statistics for each group of a frequency table.

    Args:
        quartiles: Names of the `QUARTILES` to include.

    Returns:
        The keys, `row_count`, and statistics of the non-null values: `value_count`, `mean`, `std`
        (sample standard deviation), `min`, `max` and the requested quartiles.
    """
    mean = "try_divide(group_sum, group_size)"
    sum_of_squares = f"sum(pow({value_col} - {mean}, 2) * {WEIGHT})"
    stat_exprs = [
        f"sum({WEIGHT}) AS row_count",
        "max(group_size) AS value_count",
        f"max({mean}) AS mean",
        f"sqrt(try_divide({sum_of_squares}, max(group_size) - 1)) AS std",
        f"min({value_col}) AS min",
        f"max({value_col}) AS max",
    ]
    quantiles = [quantile(value_col, QUARTILES[name]).alias(name) for name in quartiles]
    return (
        rank_values(counts, keys, value_col)
        .groupBy(*keys)
        .agg(*map(expr, stat_exprs), *quantiles)
    )


def weighted_count(condition: Column) -> Column:
    """Sum the weights of the frequency table rows that match `condition`."""
    return F.sum(when(condition, col(WEIGHT)).otherwise(0))


def weighted_mean(value: Column) -> Column:
    """Compute the weighted mean of `value` over a frequency table, ignoring nulls."""
    return try_divide(F.sum(value * col(WEIGHT)), weighted_count(value.isNotNull()))
