"""Normalization of postings with JSON category lists into job, category and link tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, posexplode

from jobmill.functions.categories import PARSE_OUTCOMES, parse_categories, parse_outcome
from jobmill.operators.distribution import WEIGHT, count_by, weighted_count
from jobmill.operators.frames import require_columns, share_of_total
from jobmill.operators.skew import with_global_row_number, splittable_join
from jobmill.schema import CATEGORIES, JOB_ID


@dataclass(frozen=True)
class StarSchema:
    """The normalized job tables. Keys are not enforced: ids may be null, duplicated or unmatched.

    Attributes:
        jobs: One row per posting, without its category list.
        links: One row per `job_id` and `category_id`, with the category's `list_position`.
        categories: One row per `category_id` and `category_name`, optionally with a `sector`.
    """

    jobs: DataFrame
    links: DataFrame
    categories: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by stored table name."""
        return {
            "jobs": self.jobs,
            "job_categories": self.links,
            "categories": self.categories,
        }


def explode_categories(postings: DataFrame) -> DataFrame:
    """Return one row per posting and listed category, with its position. Duplicates are kept."""
    require_columns(postings, [JOB_ID, CATEGORIES])
    items = posexplode(parse_categories(col(CATEGORIES))).alias("list_position", "item")
    exploded = postings.select(col(JOB_ID).alias("job_id"), items)
    return exploded.select("job_id", "list_position", "item.*")


def build_distinct_links(postings: DataFrame) -> DataFrame:
    """Return links deduplicated by job id and category id, keeping the earliest list position."""
    return normalize(postings).links


def count_category_mentions(postings: DataFrame) -> DataFrame:
    """Count mentions per category id and name, parsing each distinct category list only once."""
    list_counts = count_by(postings, CATEGORIES)
    exploded = list_counts.select(WEIGHT, inline(parse_categories(col(CATEGORIES))))
    return exploded.groupBy("category_id", "category_name").agg(
        F.sum(WEIGHT).alias("mentions")
    )


def normalize(
    postings: DataFrame, exploded_categories: DataFrame | None = None
) -> StarSchema:
    """Split postings into job, link and category tables. A category id may have several names.

    Args:
        exploded_categories: Materialized output of `explode_categories`, to avoid parsing again.
    """
    exploded_categories = (
        explode_categories(postings)
        if exploded_categories is None
        else exploded_categories
    )
    min_position = F.min("list_position").alias("list_position")
    links = exploded_categories.groupBy("job_id", "category_id").agg(min_position)
    categories = exploded_categories.select("category_id", "category_name").distinct()
    return StarSchema(postings.drop(CATEGORIES), links, categories)


def summarize_category_usage(postings: DataFrame) -> DataFrame:
    """Return `count_category_mentions` numbered by id and name, with the name count per id."""
    category_columns = [col("category_id"), col("category_name")]
    numbered = with_global_row_number(
        count_category_mentions(postings), category_columns, "category_order"
    )
    name_counts = numbered.groupBy("category_id").agg(count("*").alias("names_for_id"))
    usage = splittable_join(numbered, name_counts, ["category_id"])
    return usage.select(*category_columns, "mentions", "names_for_id", "category_order")


def count_parse_outcomes(postings: DataFrame) -> DataFrame:
    """Count postings by category parse outcome: success, or why the result is empty or partial."""
    outcome = col("outcome")
    list_counts = count_by(postings, CATEGORIES).withColumn(
        "outcome", parse_outcome(col(CATEGORIES))
    )
    return (
        list_counts.agg(
            *[weighted_count(outcome == name).alias(name) for name in PARSE_OUTCOMES]
        )
        .fillna(0)
        .unpivot([], None, "outcome", "postings")
        .withColumn("share", share_of_total("postings"))
    )
