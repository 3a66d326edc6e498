"""Model-based queries. These have no SQL equivalent, so tests check properties and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.models import occupations, pay_period, pay_premium, segments
from jobmill.operators.skew import splittable_join
from jobmill.plans import modeling
from jobmill.queries._inputs import load_enriched_jobs
from jobmill.schema import JOB_ID, EXPERIENCE_LEVEL, SALARY, SALARY_COLUMNS, TITLE
from jobmill.session import unique_work_dir
from jobmill.sources.tables import load, table_path


def employer_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each employer's pay versus the market, controlling for experience and industry."""
    return pay_premium.employer_pay_premium(load_enriched_jobs(spark, data_dir))


def employer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers into six segments by hiring volume, pay, seniority and use of contracts."""
    profiles = segments.build_hiring_profiles(load(spark, data_dir, "postings_raw"))
    return segments.segment_employers(profiles)


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries for recent jobs using a model trained on earlier jobs."""
    output_dir = unique_work_dir(spark, "salary-model")
    industry_map_path = table_path(data_dir, "industry_map")
    predictions = modeling.run_salary_training(
        spark, data_dir, output_dir, industry_map_path=industry_map_path
    ).table
    return predictions.select(JOB_ID, EXPERIENCE_LEVEL, SALARY, "predicted_salary")


def suggest_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for uncategorized and recent postings based on title and employer."""
    postings = load(spark, data_dir, "postings_raw")
    output_dir = unique_work_dir(spark, "category-model")
    suggestions = modeling.run_category_suggestions(postings, output_dir).table
    return suggestions.select(JOB_ID, TITLE, "actual_category", "suggested_category")


def infer_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each posting's pay period and convert its salary to monthly amounts."""
    converted = pay_period.infer_pay_period(load(spark, data_dir, "postings_raw"))
    monthly_columns = ("monthly_minimum", "monthly_maximum", "monthly_salary")
    return converted.select(
        JOB_ID, *SALARY_COLUMNS, "expected_monthly", "pay_period", *monthly_columns
    )


def pay_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per pay period and the salaries that become plausible after conversion."""
    converted = pay_period.infer_pay_period(load(spark, data_dir, "postings_raw"))
    return pay_period.pay_period_summary(converted)


def standardize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting an occupation, with that occupation's posting count and median salary."""
    postings = load(spark, data_dir, "postings_raw").select(JOB_ID, TITLE, SALARY)
    result = modeling.run_title_standardization(
        postings, unique_work_dir(spark, "occupations")
    )
    occupation_stats = result.reports["occupation_salaries"].select(
        "occupation", "postings", "median_salary"
    )
    occupation_stats = occupation_stats.toDF(
        "occupation", "occupation_postings", "occupation_median_salary"
    )
    return splittable_join(result.table, occupation_stats, ["occupation"], "left")


def occupation_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posting count and salary quartiles per occupation."""
    postings_with_occupation = occupations.assign_occupations(
        load(spark, data_dir, "postings_raw")
    )
    return occupations.occupation_salaries(postings_with_occupation)
