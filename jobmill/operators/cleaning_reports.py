"""Reports on the effects of the cleaning rules, used to tune and review them."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    struct,
    when,
)

from jobmill.functions.numbers import nan_to_null
from jobmill.functions.text import clean_text
from jobmill.operators.cleaning import (
    ELIGIBILITY_STEPS,
    REJECTING_STEPS,
    STEPS,
    screen_postings,
)
from jobmill.operators.distribution import QUARTILES, WEIGHT, describe, count_by
from jobmill.operators.frames import explode_subsets, label_grid, union_by_name
from jobmill.operators.skew import with_global_row_number
from jobmill.rules import CLEANING_RULES, CleaningRules
from jobmill.schema import (
    COMPANY_NAME,
    EMPLOYMENT_TYPE,
    JOB_ID,
    SALARY,
    SALARY_COLUMNS,
    TITLE,
)
from jobmill.session import checkpoint


def employment_mix(postings: DataFrame) -> DataFrame:
    """Rank employment types by posting count. Null types count only toward the total."""
    return rank_employment_types(count_by(postings, EMPLOYMENT_TYPE))


def rank_employment_types(counts: DataFrame) -> DataFrame:
    """Compute `employment_mix` from a frequency table whose keys include employment type."""
    counts = counts.groupBy(EMPLOYMENT_TYPE).agg(F.sum(WEIGHT).alias("postings"))
    type_col = col(EMPLOYMENT_TYPE)
    count_col = col("postings")
    # The column is free text, so its cardinality is unbounded in a corrupt export.
    ranked = with_global_row_number(
        counts, [type_col.isNull(), count_col.desc(), type_col], "type_rank"
    )
    return ranked.filter(type_col.isNotNull()).select(
        type_col,
        count_col,
        (count_col / ranked.agg(F.sum(count_col)).scalar() * 100).alias("percentage"),
        col("type_rank").cast("int"),
    )


def cleaning_funnel(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Count the input, removed and output rows of each cleaning step in a single pass."""
    failed_step = col("failed_step")
    totals = screen_postings(postings, denylist, rules).agg(
        count("*").alias("postings"),
        *[count_if(failed_step == step).alias(step) for step in STEPS],
    )
    step_structs, rows_out = [], col("postings")
    for step_no, step in enumerate(STEPS, start=1):
        rows_in = rows_out
        rows_out = rows_out - col(step)
        step_structs.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(step).alias("step"),
                rows_in.alias("rows_in"),
                col(step).alias("rows_removed"),
                rows_out.alias("rows_out"),
            )
        )
    return totals.select(inline(array(*step_structs)))


def describe_salaries(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Summarize the three salary columns before and after applying the salary cap and denylist."""
    failed_step = coalesce("failed_step", lit(""))
    screened = screen_postings(postings, denylist, rules)
    is_retained = when(
        ~failed_step.isin(*ELIGIBILITY_STEPS), ~failed_step.isin(*REJECTING_STEPS)
    )
    return describe_eligible(screened.withColumn("kept", is_retained))


def describe_eligible(flagged_postings: DataFrame) -> DataFrame:
    """Compute `describe_salaries` from the `kept` flag (true in tier A, null if ineligible)."""
    phases = {"before": col("kept").isNotNull(), "after": col("kept")}
    unpivoted = flagged_postings.unpivot(
        "kept", list(SALARY_COLUMNS), "column_name", "value"
    )
    value = nan_to_null(col("value").cast("double")).alias("value")
    counts = checkpoint(count_by(unpivoted, "kept", "column_name", value))
    all_groups = label_grid(
        flagged_postings.sparkSession, phase=phases, column_name=SALARY_COLUMNS
    )
    counts = union_by_name(
        [
            explode_subsets(counts, "phase", phases),
            all_groups.withColumn(WEIGHT, lit(0)),
        ]
    )
    return describe(counts, ["phase", "column_name"], "value", list(QUARTILES)).select(
        "phase",
        "column_name",
        "value_count",
        col("mean").alias("mean_value"),
        col("std").alias("std_value"),
        col("min").alias("min_value"),
        "q1",
        col("median").alias("median_value"),
        "q3",
        col("max").alias("max_value"),
    )


def salary_preview(postings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the salaries of the postings with the lowest ids, for spot checks."""
    columns = [JOB_ID, *SALARY_COLUMNS]
    return postings.select(*columns).orderBy(*map(asc_nulls_last, columns)).limit(limit)


def title_exclusion_audit(
    postings: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Count postings per word containing a title keyword, such as 'international' for 'intern'."""
    keywords = [keyword.lower() for keyword in rules.title_keywords]
    title = col(TITLE)

    def extract_matches(keyword: str) -> Column:
        # A lookahead at each word start also captures overlapping matches.
        pattern = lit(f"(?<![a-z])(?=([a-z]*{re.escape(keyword)}[a-z]*))")
        words = when(title.contains(keyword), regexp_extract_all(title, pattern, 1))
        return struct(
            lit(keyword).alias("keyword"), array_distinct(words).alias("words")
        )

    return (
        postings.select(lower(clean_text(title)).alias(TITLE))
        .select(inline(array(*map(extract_matches, keywords))))
        .select("keyword", explode("words").alias("matched_text"))
        .groupBy("keyword", "matched_text")
        .agg(count("*").alias("postings"))
        .withColumn("whole_word", col("matched_text") == col("keyword"))
    )


def tier_comparison(cleaned_postings: DataFrame) -> DataFrame:
    """Summarize postings, employers and pay by tier and employment type, after `clean_postings`."""
    tiers = {"A": lit(True), "B": col("in_tier_b"), "C": col("in_tier_c")}
    keys = ["tier", EMPLOYMENT_TYPE]
    # Grouping sets count postings by company and, separately, by salary in a single pass.
    group_cols = ["in_tier_b", "in_tier_c", EMPLOYMENT_TYPE]
    grouping_sets = [[*group_cols, COMPANY_NAME], [*group_cols, SALARY]]
    grouped = cleaned_postings.groupingSets(
        grouping_sets, *group_cols, COMPANY_NAME, SALARY
    )
    counts = explode_subsets(
        checkpoint(grouped.agg(count("*").alias(WEIGHT))), "tier", tiers
    )

    company_name = nullif(col(COMPANY_NAME), lit(""))
    company_counts = counts.groupBy(*keys).agg(
        count_distinct(company_name).alias("companies")
    )
    salary_counts = counts.filter(col(SALARY).isNotNull())
    tier_a_count = F.max("row_count").over(Window.partitionBy(EMPLOYMENT_TYPE))
    return (
        describe(salary_counts, keys, SALARY)
        .join(company_counts, keys)
        .select(
            *keys,
            col("row_count").alias("postings"),
            "companies",
            col("mean").alias("mean_salary"),
            col("median").alias("median_salary"),
            (col("row_count") / tier_a_count).alias("share_of_tier_a"),
        )
    )
