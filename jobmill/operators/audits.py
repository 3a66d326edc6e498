"""Data quality checks for raw postings. They report suspect rows without removing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from jobmill.functions.numbers import exceeds, nan_to_null
from jobmill.functions.text import clean_company_name, unicode_upper
from jobmill.operators.frames import normalize_for_comparison
from jobmill.operators.skew import with_global_row_number, splittable_join
from jobmill.schema import COMPANY_NAME, JOB_ID, SALARY_COLUMNS


def salary_range_checks() -> dict[str, Column]:
    """Return non-null flags for a minimum above the maximum and an average outside the range."""
    minimum, maximum, average = map(col, SALARY_COLUMNS)
    return {
        "inverted_range": exceeds(minimum, maximum),
        "average_outside": exceeds(minimum, average) | exceeds(average, maximum),
    }


def salary_range_violations(postings: DataFrame) -> DataFrame:
    """Return the id and salaries of each posting that fails any of the `salary_range_checks`."""
    salary_cols = [nan_to_null(col(name)).alias(name) for name in SALARY_COLUMNS]
    flagged = postings.select(JOB_ID, *salary_cols).withColumns(salary_range_checks())
    return flagged.filter(col("inverted_range") | col("average_outside"))


def violation_totals(violations: DataFrame) -> DataFrame:
    """Return one row with the counts of `salary_range_violations` by type."""
    return violations.agg(
        count_if("inverted_range").alias("inverted_ranges"),
        count_if("average_outside").alias("averages_outside"),
    )


def find_duplicate_ids(postings: DataFrame) -> DataFrame:
    """Return each duplicate id with its total and distinct row counts. Null ids form one group.

    Rows with the same id are compared by a 128-bit hash, so only the id and 16 bytes are shuffled
    instead of the full row.
    """
    values = [normalize_for_comparison(field) for field in postings.schema]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_input = struct(*values, *[value.isNull() for value in values])
    hash_cols = [
        xxhash64(lit(seed), hash_input).alias(f"_hash_{seed}") for seed in (1, 2)
    ]
    row_count = col("row_count")
    version_count = col("versions")
    return (
        postings.groupBy(JOB_ID, *hash_cols)
        .count()
        .groupBy(JOB_ID)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter(row_count > 1)
        .withColumns(
            {"repeated_ids": row_count - 1, "repeated_rows": row_count - version_count}
        )
    )


def duplicate_totals(duplicates: DataFrame) -> DataFrame:
    """Return one row with the counts of duplicate rows and ids, excluding first occurrences."""
    count_cols = ("repeated_rows", "repeated_ids")
    return duplicates.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    )


def company_spellings(postings: DataFrame) -> DataFrame:
    """Return each raw company name with its sort position and its cleaned name's spelling count."""
    raw_name = col("raw_name")
    name_counts = postings.groupBy(col(COMPANY_NAME).alias("raw_name")).agg(
        count("*").alias("postings")
    )
    name_counts = name_counts.withColumn("company", clean_company_name(raw_name))
    numbered = with_global_row_number(
        name_counts, [raw_name.asc_nulls_last()], "name_order"
    )
    spelling_counts = numbered.groupBy("company").agg(count("*").alias("spellings"))
    return splittable_join(
        numbered, spelling_counts, ["company"], nulls_match=True
    ).select(
        raw_name,
        "name_order",
        unicode_upper(raw_name).alias("upper_name"),
        "company",
        "postings",
        "spellings",
    )
