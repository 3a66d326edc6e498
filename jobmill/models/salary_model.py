"""Predict a posting's salary from its title, employer, years of experience, level and industry.

The model is a ridge regression of log salary on tokens, stored as a DataFrame with one weight per
token seen in training.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
)

from jobmill.models.features import fingerprint, to_fixed_point, text_tokens, token
from jobmill.models.ridge import fit_ridge
from jobmill.operators.distribution import describe
from jobmill.operators.frames import literal_table
from jobmill.operators.outliers import count_jobs_by_salary
from jobmill.operators.skew import splittable_join
from jobmill.rules import SALARY_RULES, SalaryRules
from jobmill.schema import INDUSTRY, EXPERIENCE_LEVEL, SALARY, YEARS_EXPERIENCE

# Intercept token. Its weight is the mean log salary.
BASE_TOKEN = ""


def train_salary_model(
    training: DataFrame,
    penalty: float = 1.5,
    tolerance: float = 0.03,
    max_iterations: int = 50,
) -> DataFrame | None:
    """Fit the model on enriched jobs with positive salaries.

    Returns `(token, weight)` rows, or None if there are no such jobs. See `fit_ridge` for the
    arguments.
    """
    intercept = training.agg(avg(log(SALARY))).first()[0]
    if intercept is None:
        return None
    examples = _with_tokens(training).select(
        "tokens", (log(SALARY) - intercept).alias("label")
    )
    weights = fit_ridge(examples, penalty, tolerance, max_iterations)
    return weights.union(
        literal_table(training.sparkSession, token=[BASE_TOKEN], weight=[intercept])
    )


def predict_salaries(
    model: DataFrame, jobs: DataFrame, rules: SalaryRules = SALARY_RULES
) -> DataFrame:
    """Add `predicted_salary` to enriched jobs, clipped to the plausible range."""
    tokenized = _with_tokens(jobs).withColumn("features_key", fingerprint("tokens"))
    unique_features = tokenized.select("features_key", "tokens").dropDuplicates(
        ["features_key"]
    )
    feature_tokens = unique_features.select(
        "features_key", explode("tokens").alias("token")
    )
    effects = feature_tokens.join(model, "token").groupBy("features_key")
    effects = effects.agg((F.sum(to_fixed_point("weight")) / 1e6).alias("effect"))

    intercept = model.filter(col("token") == BASE_TOKEN).select("weight").scalar()
    prediction = exp(intercept + coalesce("effect", lit(0.0)))
    clipped = least(
        greatest(prediction, lit(rules.min_plausible)), lit(rules.max_plausible)
    )
    scored = splittable_join(
        tokenized.drop("tokens"), effects, ["features_key"], "left"
    )
    return scored.select(*jobs.columns, clipped.alias("predicted_salary"))


def holdout_error(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of a per-level median baseline.

    For levels not seen in training, the baseline falls back to the global median.
    """
    counts = count_jobs_by_salary(training, EXPERIENCE_LEVEL)
    global_median = describe(counts, [], SALARY).select("median").scalar()
    # Safe to broadcast: at most one median for each of the ten levels.
    medians = broadcast(
        describe(counts, [EXPERIENCE_LEVEL], SALARY).select(EXPERIENCE_LEVEL, "median")
    )
    with_baseline = scored.join(medians, EXPERIENCE_LEVEL, "left").withColumn(
        "guess", coalesce("median", global_median)
    )
    return with_baseline.agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("predicted_salary") - col(SALARY))).alias("model_error"),
        avg(F.abs(col("guess") - col(SALARY))).alias("baseline_error"),
    )


def _with_tokens(jobs: DataFrame) -> DataFrame:
    categorical_tokens = array(
        token("years", col(YEARS_EXPERIENCE).try_cast("int")),
        token("level", col(EXPERIENCE_LEVEL)),
        token("industry", col(INDUSTRY)),
    )
    return jobs.withColumn("tokens", concat(text_tokens(), categorical_tokens))
