"""Co-occurrence counts and lift for pairs of job categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    posexplode,
    size,
    sort_array,
)

from jobmill.operators.distribution import WEIGHT, count_by
from jobmill.session import checkpoint


def category_cooccurrence(links: DataFrame) -> DataFrame:
    """Compute job counts and lift for each pair of categories that share a job.

    To avoid a self-join on the links, jobs with the same categories are aggregated into one
    weighted set, whose size is bounded by the number of categories. Pair weights are then
    partially aggregated from the distinct sets before the pairs are shuffled.
    """
    category_sets = (
        links.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(sort_array(collect_set("category_id")).alias("ids"))
    )
    set_counts = checkpoint(count_by(category_sets, "ids"))
    exploded = set_counts.select(
        WEIGHT, "ids", posexplode("ids").alias("place", "category_a")
    )
    category_counts = exploded.groupBy("category_a").agg(F.sum(WEIGHT).alias("jobs_a"))
    subsequent_ids = F.slice("ids", col("place") + 2, size("ids"))
    pair_counts = (
        exploded.withColumn("category_b", explode(subsequent_ids))
        .groupBy("category_a", "category_b")
        .agg(F.sum(WEIGHT).alias("jobs_both"))
    )
    total_jobs = set_counts.agg(F.sum(WEIGHT)).scalar()
    lift = col("jobs_both") / col("jobs_a") * total_jobs / col("jobs_b")
    return (
        pair_counts.join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "jobs_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            "jobs_both",
            "jobs_a",
            "jobs_b",
            lift.alias("lift"),
        )
    )
