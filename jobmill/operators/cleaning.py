"""Apply the cleaning rules and classify postings into three nested quality tiers.

Tier A passes the six rejection rules. Tier B also requires plausible years of experience, and
tier C additionally requires a minimum salary.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnan, lit, when

from jobmill.functions.text import (
    any_of_pattern,
    clean_company_name,
    clean_text,
    has_text,
)
from jobmill.operators.frames import require_columns
from jobmill.operators.membership import flag_bloom_candidates
from jobmill.operators.skew import salted_left_join, splittable_join
from jobmill.rules import CLEANING_RULES, CleaningRules
from jobmill.schema import (
    CATEGORIES,
    COMPANY_NAME,
    EMPLOYMENT_TYPE,
    JOB_ID,
    SALARY,
    SALARY_COLUMNS,
    TITLE,
    YEARS_EXPERIENCE,
)

TIERS = ("A", "B", "C")

# Rule names in evaluation order.
ELIGIBILITY_STEPS = (
    "blank_categories",
    "employment_type",
    "title_keyword",
    "hourly_title",
)
REJECTING_STEPS = (*ELIGIBILITY_STEPS, "salary_cap", "denylist")
STEPS = (*REJECTING_STEPS, "experience_cap", "salary_floor")

SCREENING_COLUMN = "screening"


def required_columns(rules: CleaningRules = CLEANING_RULES) -> list[str]:
    """Return the columns that cleaning and its reports use or drop. Other columns pass through."""
    text_cols = [JOB_ID, CATEGORIES, EMPLOYMENT_TYPE, TITLE, COMPANY_NAME]
    return [*text_cols, YEARS_EXPERIENCE, *SALARY_COLUMNS, *rules.unused_columns]


def row_rules(
    title: Column, rules: CleaningRules = CLEANING_RULES
) -> dict[str, Column]:
    """Return the pass condition for each step except the denylist. Null counts as a failure.

    Args:
        title: The cleaned title. Cleaning is required to match 'Part-Time' and '$12/hr'.
    """
    title_text = coalesce(title, lit(""))
    salary = col(SALARY)
    return {
        "blank_categories": has_text(col(CATEGORIES)),
        "employment_type": col(EMPLOYMENT_TYPE).isin(list(rules.employment_types)),
        "title_keyword": ~title_text.rlike(
            f"(?i){any_of_pattern(rules.title_keywords)}"
        ),
        "hourly_title": ~title_text.rlike(f"(?i){rules.hourly_rate_pattern}"),
        "salary_cap": salary <= rules.max_salary,
        "experience_cap": col(YEARS_EXPERIENCE) <= rules.max_years,
        "salary_floor": (salary >= rules.min_salary) & ~isnan(salary),
    }


def filter_by_rules(
    postings: DataFrame, *steps: str, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Return the postings that pass the named `row_rules`, without modifying them."""
    conditions = row_rules(clean_text(col(TITLE)), rules)
    for step in steps:
        postings = postings.filter(conditions[step])
    return postings


def drop_blank_categories(postings: DataFrame) -> DataFrame:
    """Drop postings with blank categories. Empty lists and malformed JSON do not count as blank."""
    return postings.filter(has_text(col(CATEGORIES)))


def drop_denied(postings: DataFrame, denylist: DataFrame) -> DataFrame:
    """Drop postings whose exact id is on the denylist. Postings with a null id are kept."""
    return splittable_join(
        postings, denylist.select(JOB_ID).distinct(), [JOB_ID], "left_anti"
    )


def drop_unused_columns(
    postings: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Drop the empty and constant columns. They are required, since every raw export has them."""
    return require_columns(postings, rules.unused_columns).drop(*rules.unused_columns)


def clean_text_columns(postings: DataFrame) -> DataFrame:
    """Clean the title and company name, and uppercase the company name."""
    return postings.withColumns(
        {
            TITLE: clean_text(col(TITLE)),
            COMPANY_NAME: clean_company_name(col(COMPANY_NAME)),
        }
    )


def clean_postings(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Return tier A postings with cleaned text and non-null `in_tier_b` and `in_tier_c` flags."""
    eligible = _filter_eligible(
        filter_by_rules(postings, "salary_cap", rules=rules), rules
    )
    return drop_denied(eligible, denylist)


def prescreen(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Return postings that pass `ELIGIBILITY_STEPS`, as in `clean_postings` but without a shuffle.

    The `screening` column is 'capped' if the salary fails the cap, 'suspect' if the Bloom filter
    flags the id as a possible denylist match, and otherwise 'clear', which means tier A.
    """
    flagged = flag_bloom_candidates(
        _filter_eligible(postings, rules), denylist, [JOB_ID], SCREENING_COLUMN
    )
    denylist_status = when(col(SCREENING_COLUMN), "suspect").otherwise("clear")
    within_cap = row_rules(col(TITLE), rules)["salary_cap"]
    return flagged.withColumn(
        SCREENING_COLUMN, when(within_cap, denylist_status).otherwise("capped")
    )


def resolve_denylist_candidates(
    candidates: DataFrame, denylist: DataFrame
) -> DataFrame:
    """Resolve the 'suspect' rows from `prescreen` to 'denied' or 'clear' with an exact join."""
    denied_ids = (
        denylist.select(JOB_ID).distinct().withColumn(SCREENING_COLUMN, lit("denied"))
    )
    joined = splittable_join(
        candidates.drop(SCREENING_COLUMN), denied_ids, [JOB_ID], "left"
    )
    return joined.withColumn(SCREENING_COLUMN, coalesce(SCREENING_COLUMN, lit("clear")))


def validate_tier(tier: str) -> None:
    """Raise `ValueError` unless `tier` is one of `TIERS`."""
    if tier not in TIERS:
        raise ValueError(f"tier must be one of {', '.join(TIERS)}, not {tier!r}")


def select_tier(cleaned: DataFrame, tier: str) -> DataFrame:
    """Filter the output of `clean_postings` to one tier and drop the tier flags."""
    validate_tier(tier)
    tier_rows = (
        cleaned if tier == "A" else cleaned.filter(col(f"in_tier_{tier.lower()}"))
    )
    return tier_rows.drop("in_tier_b", "in_tier_c")


def screen_postings(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Add `failed_step`, the first of `STEPS` each posting fails. Other columns are unchanged."""
    with_clean_title = postings.withColumn("_title", clean_text(col(TITLE)))
    return _with_failed_step(with_clean_title, col("_title"), denylist, rules).drop(
        "_title"
    )


def assign_tiers(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Clean each posting and add either the strictest `tier` it meets or its rejection `reason`.

    Supports both batch DataFrames and the streaming change feed.
    """
    failed_step = col("failed_step")
    tier = (
        when(failed_step.isNull(), "C")
        .when(failed_step == "salary_floor", "B")
        .when(failed_step == "experience_cap", "A")
    )
    reason = when(failed_step.isin(*REJECTING_STEPS), failed_step)
    cleaned = clean_text_columns(drop_unused_columns(postings, rules))
    screened = _with_failed_step(cleaned, col(TITLE), denylist, rules)
    return screened.withColumns({"tier": tier, "reason": reason}).drop("failed_step")


def rejected(
    postings: DataFrame, denylist: DataFrame, rules: CleaningRules = CLEANING_RULES
) -> DataFrame:
    """Return the raw postings excluded from tier A, with the first failed rule as `reason`."""
    screened = screen_postings(postings, denylist, rules).withColumnRenamed(
        "failed_step", "reason"
    )
    return screened.filter(col("reason").isin(*REJECTING_STEPS))


def _filter_eligible(postings: DataFrame, rules: CleaningRules) -> DataFrame:
    # These two rules do not need cleaned text, so they are applied at the scan.
    candidates = filter_by_rules(
        postings, "blank_categories", "employment_type", rules=rules
    )
    cleaned = clean_text_columns(drop_unused_columns(candidates, rules))
    conditions = row_rules(col(TITLE), rules)

    def passes_all(*steps: str) -> Column:
        return reduce(and_, map(conditions.get, steps)).eqNullSafe(True)

    # Filter with explode: predicate pushdown would move a regular filter below the title cleaning
    # and repeat that work, whereas a generator is not pushed down.
    filter_generator = explode(
        when(passes_all("title_keyword", "hourly_title"), array(lit(0)))
    )
    tier_flags = {
        "in_tier_b": passes_all("experience_cap"),
        "in_tier_c": passes_all("experience_cap", "salary_floor"),
    }
    return (
        cleaned.withColumn("_kept", filter_generator)
        .drop("_kept")
        .withColumns(tier_flags)
    )


def _with_failed_step(
    postings: DataFrame, title: Column, denylist: DataFrame, rules: CleaningRules
) -> DataFrame:
    # Evaluate the rules before the join so that downstream filters do not re-evaluate them.
    conditions = row_rules(title, rules)
    failures = [
        when(~condition.eqNullSafe(True), step)
        for step, condition in conditions.items()
    ]
    evaluated = postings.withColumn("failed_step", coalesce(*failures))

    denied_ids = (
        denylist.select(JOB_ID).distinct().withColumn("_denied", lit("denylist"))
    )
    failed_step = col("failed_step")
    first_failure = coalesce(
        when(failed_step.isin(*REJECTING_STEPS), failed_step), "_denied", failed_step
    )
    if postings.isStreaming:
        joined = salted_left_join(evaluated, denied_ids, JOB_ID, col("change_id"))
    else:
        joined = splittable_join(evaluated, denied_ids, [JOB_ID], "left")
    return joined.withColumn("failed_step", first_failure).drop("_denied")
