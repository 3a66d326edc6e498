"""Jobs that train, save, apply and evaluate models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobmill.models import category_model, occupations, salary_model
from jobmill.models.features import HOLDOUT_START_DATE, is_held_out
from jobmill.operators import enrich, outliers
from jobmill.plans.result import JobResult, write_reports
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import (
    COMPANY_NAME,
    INDUSTRY,
    JOB_ID,
    EXPERIENCE_LEVEL,
    SALARY,
    TITLE,
    YEARS_EXPERIENCE,
)
from jobmill.sources.star import read_star
from jobmill.sources.tables import (
    read_industry_map,
    read_table,
    spread,
    table_path,
    write_table,
)

SALARY_MODEL_FOLDER = "salary_model"


def run_salary_training(
    spark: SparkSession,
    database: str,
    output: str,
    *,
    industry_map_path: str | None = None,
    holdout_from: date = HOLDOUT_START_DATE,
    rules: SalaryRules = SALARY_RULES,
) -> JobResult:
    """Train and save the salary model, then score the holdout set.

    IQR-filtered jobs posted before `holdout_from` are used for training and the rest are held out.
    If the training set is empty, no model is saved and the result table is empty.
    """
    star = read_star(spark, database)
    industry_map = read_industry_map(spark, industry_map_path)
    filtered_jobs = outliers.enrich_and_filter(star, industry_map, rules)
    columns = [
        JOB_ID,
        TITLE,
        COMPANY_NAME,
        YEARS_EXPERIENCE,
        EXPERIENCE_LEVEL,
        INDUSTRY,
        SALARY,
    ]
    examples = filtered_jobs.select(
        *columns, is_held_out(holdout_from).alias("held_out")
    )
    train_df, holdout_df = _write_train_test_split(examples, output)

    model = salary_model.train_salary_model(train_df)
    if model is None:
        empty_predictions = holdout_df.limit(0).withColumn(
            "predicted_salary", lit(None).cast("double")
        )
        return JobResult(
            write_table(empty_predictions, table_path(output, "predictions"))
        )

    model = write_table(model, f"{output}/{SALARY_MODEL_FOLDER}")
    predictions = salary_model.predict_salaries(model, holdout_df, rules)
    predictions = write_table(predictions, table_path(output, "predictions"))
    error_metrics = salary_model.holdout_error(predictions, train_df)
    return JobResult(
        predictions, write_reports(spark, {"holdout_error": error_metrics}, output)
    )


def run_salary_scoring(
    spark: SparkSession,
    database: str,
    model_path: str,
    output: str,
    *,
    industry_map_path: str | None = None,
    rules: SalaryRules = SALARY_RULES,
) -> JobResult:
    """Predict the salary of every job in `database` using a saved model."""
    star = read_star(spark, database)
    enriched = enrich.enrich_jobs(star, read_industry_map(spark, industry_map_path))
    predictions = salary_model.predict_salaries(
        read_table(spark, model_path), enriched, rules
    )
    return JobResult(write_table(predictions, table_path(output, "predictions")))


def run_category_suggestions(
    postings: DataFrame, output: str, holdout_from: date = HOLDOUT_START_DATE
) -> JobResult:
    """Suggest categories for uncategorized postings, and for the holdout set to measure accuracy."""
    examples = spread(postings).select(
        JOB_ID,
        TITLE,
        COMPANY_NAME,
        category_model.main_category(),
        is_held_out(holdout_from).alias("held_out"),
    )
    needs_prediction = col("held_out") | col("actual_category").isNull()
    train_df, scoring_df = _write_train_test_split(
        examples.withColumn("held_out", needs_prediction), output
    )

    model = category_model.train_category_model(train_df)
    model = write_table(model, table_path(output, "category_model"))
    suggestions = category_model.suggest_categories(model, scoring_df)
    suggestions = write_table(suggestions, table_path(output, "suggestions"))
    reports = {"holdout_accuracy": category_model.holdout_accuracy(model, suggestions)}
    return JobResult(suggestions, write_reports(postings.sparkSession, reports, output))


def run_title_standardization(
    postings: DataFrame, output: str, rules: SalaryRules = SALARY_RULES
) -> JobResult:
    """Write the postings with their assigned occupations, and a salary report by occupation."""
    labeled = occupations.assign_occupations(spread(postings))
    labeled = write_table(labeled, table_path(output, "postings"))
    reports = {"occupation_salaries": occupations.occupation_salaries(labeled, rules)}
    return JobResult(labeled, write_reports(postings.sparkSession, reports, output))


def _write_train_test_split(
    examples: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write the examples partitioned by `held_out`, and return the training and holdout sets.

    The examples are materialized because training reads them many times.
    """
    materialized = write_table(
        examples, table_path(output, "examples"), partition_by=["held_out"]
    )
    held_out = col("held_out")
    return materialized.filter(~held_out).drop("held_out"), materialized.filter(
        held_out
    ).drop("held_out")
