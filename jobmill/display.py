"""Report formatting for display. Stored tables keep raw numbers and have no guaranteed order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from jobmill.functions.experience import LEVELS
from jobmill.operators.market import label_sector_report
from jobmill.operators.outliers import STAGES
from jobmill.operators.salary_reports import label_overview
from jobmill.schema import EXPERIENCE_LEVEL

# Custom value order for categorical columns, listed by sort precedence.
_SORT_ORDERS = {
    "stage": STAGES,
    "phase": ("before", "after"),
    "scope": ("raw", "categorized"),
    EXPERIENCE_LEVEL: LEVELS,
}
_RANK_COLUMNS = ("pay_rank", "type_rank", "bin_sequence")
_LABEL_FORMATTERS = {
    "salary_overview": label_overview,
    "sector_status": label_sector_report,
}


def format_for_display(name: str, report: DataFrame) -> DataFrame:
    """Sort a report and apply its label formatter, if it has one.

    Rows are sorted by categorical and rank columns, then by descending posting count.
    """
    columns = set(report.columns)
    sort_keys: list[Column | str] = [
        array_position(lit(list(values)), col(key))
        for key, values in _SORT_ORDERS.items()
        if key in columns
    ]
    sort_keys += [rank for rank in _RANK_COLUMNS if rank in columns]
    if "postings" in columns:
        sort_keys.append(desc("postings"))
    sorted_df = report.orderBy(*sort_keys, *report.columns)
    return (
        _LABEL_FORMATTERS[name](sorted_df) if name in _LABEL_FORMATTERS else sorted_df
    )
