"""Segment employers by hiring volume, pay, seniority and contract share using k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
)

from jobmill.operators.employers import with_company
from jobmill.operators.outliers import filter_plausible_salaries
from jobmill.rules import CLEANING_RULES, SALARY_RULES, SalaryRules
from jobmill.schema import EMPLOYMENT_TYPE, SALARY, YEARS_EXPERIENCE
from jobmill.session import checkpoint

logger = logging.getLogger(__name__)


def build_hiring_profiles(
    postings: DataFrame,
    min_postings: int = 5,
    max_years: int = CLEANING_RULES.max_years,
    rules: SalaryRules = SALARY_RULES,
) -> DataFrame:
    """Aggregate posting count, mean salary, mean experience and contract share per company.

    Only valid postings count, and companies with fewer than `min_postings` are excluded.
    """
    valid_postings = filter_plausible_salaries(postings, rules).filter(
        col(YEARS_EXPERIENCE).between(0, max_years)
    )
    contract_count = count_if(col(EMPLOYMENT_TYPE) == "Contract")
    return (
        with_company(valid_postings)
        .groupBy("company")
        .agg(
            count("*").alias("postings"),
            avg(SALARY).alias("mean_salary"),
            avg(YEARS_EXPERIENCE).alias("mean_years"),
            (contract_count / count("*")).alias("contract_share"),
        )
        .filter(col("postings") >= min_postings)
    )


def segment_employers(
    profiles: DataFrame,
    num_segments: int = 6,
    seed: int = 1,
    tolerance: float = 0.02,
    max_iterations: int = 40,
) -> DataFrame:
    """Add a `segment` to the output of `build_hiring_profiles`, numbered from 1 by ascending pay.

    Posting count and salary are log-transformed, and all four features are standardized.

    Args:
        tolerance: Stop when no centroid moves by more than this many standard deviations.
        max_iterations: Stop with a warning on reaching this many iterations.
    """
    profiles = checkpoint(profiles)
    features = array(
        log("mean_salary"), log("postings"), "mean_years", "contract_share"
    )
    if profiles.select(features).distinct().limit(2).count() < 2:
        return profiles.withColumn("segment", lit(1))
    vectorized = profiles.withColumn("measures", array_to_vector(features))
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaled = scaler.fit(vectorized).transform(vectorized)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=max_iterations, tol=tolerance
    ).fit(scaled)
    if model.summary.numIter >= max_iterations:
        logger.warning(
            "the segments may not have settled after %d iterations", max_iterations
        )

    centroid_pay = [center[0] for center in model.clusterCenters()]
    clusters_by_pay = sorted(range(len(centroid_pay)), key=centroid_pay.__getitem__)
    segment = array_position(lit(clusters_by_pay), col("prediction")).cast("int")
    return model.transform(scaled).select(*profiles.columns, segment.alias("segment"))
