"""Distribution drift between a new export and the stored database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    lit,
    try_divide,
    when,
)

from jobmill.functions.numbers import nan_to_null
from jobmill.operators.distribution import QUARTILES, describe, count_by
from jobmill.operators.enrich import enrich_jobs, with_level, with_listed_industry
from jobmill.operators.frames import union_by_name
from jobmill.operators.normalize import StarSchema
from jobmill.operators.outliers import is_plausible, filter_plausible_salaries
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import EMPLOYMENT_TYPE, INDUSTRY, EXPERIENCE_LEVEL, SALARY, STATUS
from jobmill.session import checkpoint

MEASURES = (EMPLOYMENT_TYPE, STATUS, EXPERIENCE_LEVEL, INDUSTRY, SALARY)


def drift_report(
    export: DataFrame,
    star: StarSchema,
    industry_map: DataFrame,
    rules: SalaryRules = SALARY_RULES,
) -> DataFrame:
    """Compare stored and new row counts and shares per `bucket` for each of the `MEASURES`.

    A measure's `drift` is the total variation distance: the share of postings that would have to
    change bucket for the distributions to match. Salaries are bucketed by the quartiles of the
    stored plausible salaries. If either dataset is empty, its shares and the drift are null.
    """
    salary_bucket = _salary_quartile_bucket(star.jobs, rules)
    datasets = {
        False: enrich_jobs(star, industry_map),
        True: with_listed_industry(with_level(export), industry_map),
    }
    combined = union_by_name(
        df.withColumn(SALARY, salary_bucket).select(
            *MEASURES, lit(is_new).alias("is_new")
        )
        for is_new, df in datasets.items()
    )
    buckets = combined.unpivot("is_new", None, "measure", "bucket").groupBy(
        "measure", "bucket"
    )
    counts = buckets.agg(
        count_if(~col("is_new")).alias("stored_rows"),
        count_if("is_new").alias("new_rows"),
    )
    shares = checkpoint(counts).withColumns(
        {
            "stored_share": try_divide("stored_rows", lit(star.jobs.count())),
            "new_share": try_divide("new_rows", lit(export.count())),
        }
    )
    total_variation = F.sum(F.abs(col("stored_share") - col("new_share"))) / 2
    # Safe to broadcast: one row per measure.
    drift_by_measure = broadcast(
        shares.groupBy("measure").agg(total_variation.alias("drift"))
    )
    return shares.join(drift_by_measure, "measure")


def _salary_quartile_bucket(jobs: DataFrame, rules: SalaryRules) -> Column:
    summary = describe(
        count_by(filter_plausible_salaries(jobs, rules), SALARY),
        [],
        SALARY,
        list(QUARTILES),
    )
    salary = nan_to_null(col(SALARY))
    quartiles = [
        value for value in summary.select(*QUARTILES).first() if value is not None
    ]
    quartile_number = sum(((salary > value).cast("int") for value in quartiles), lit(1))
    return (
        when(salary.isNull(), "missing")
        .when(~is_plausible(rules), "implausible")
        .otherwise(concat(lit("Q"), quartile_number))
    )
