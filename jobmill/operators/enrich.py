"""Enrich each job with an experience level and a primary industry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    element_at,
    explode_outer,
    lit,
    pmod,
    shiftleft,
    sort_array,
    struct,
    when,
)

from jobmill.functions.categories import parse_categories
from jobmill.functions.experience import UNKNOWN_LEVEL, experience_level
from jobmill.functions.numbers import parse_number
from jobmill.operators.frames import has_columns
from jobmill.operators.normalize import StarSchema
from jobmill.operators.skew import splittable_join
from jobmill.schema import (
    CATEGORIES,
    INDUSTRY,
    JOB_ID,
    EXPERIENCE_LEVEL,
    SALARY,
    YEARS_EXPERIENCE,
)
from jobmill.taxonomy import UNKNOWN_INDUSTRY, UNMAPPED_INDUSTRY

# Job columns that the salary analysis does not use.
UNANALYZED_COLUMNS = (
    "occupationid",
    "status_id",
    "salary_type",
    "salary_maximum",
    "salary_minimum",
    "employmenttypes",
    "metadata_expirydate",
    "metadata_ispostedonbehalf",
    "metadata_newpostingdate",
    "metadata_originalpostingdate",
    "metadata_repostcount",
    "positionlevels",
)


def drop_unanalyzed_columns(jobs: DataFrame) -> DataFrame:
    """Drop any `UNANALYZED_COLUMNS` that are present."""
    return jobs.drop(*UNANALYZED_COLUMNS)


def coerce_measures(jobs: DataFrame) -> DataFrame:
    """Parse string-typed years and salary columns as numbers. Unparseable values become null."""
    string_cols = [name for name, dtype in jobs.dtypes if dtype == "string"]
    measure_cols = [
        name for name in string_cols if name.lower() in (YEARS_EXPERIENCE, SALARY)
    ]
    return jobs.withColumns({name: parse_number(col(name)) for name in measure_cols})


def with_level(jobs: DataFrame) -> DataFrame:
    """Add `experience_level`, defaulting to Unknown if the years column is missing."""
    level = (
        experience_level(col(YEARS_EXPERIENCE))
        if has_columns(jobs, YEARS_EXPERIENCE)
        else lit(UNKNOWN_LEVEL)
    )
    return coerce_measures(jobs).withColumn(EXPERIENCE_LEVEL, level)


def map_industries(
    df: DataFrame, industry_map: DataFrame, output_col: str = INDUSTRY
) -> DataFrame:
    """Add the industry by exact match on `category_name`, with a default for unmapped names."""
    mapping = industry_map.select("category_name", col(INDUSTRY).alias(output_col))
    return df.join(mapping, "category_name", "left").fillna(
        {output_col: UNMAPPED_INDUSTRY}
    )


def with_listed_industry(postings: DataFrame, industry_map: DataFrame) -> DataFrame:
    """Add the industry of the first entry in each posting's categories column, or Unknown."""
    first_category = F.slice(parse_categories(col(CATEGORIES))["category_name"], 1, 1)
    categorized = postings.withColumn("category_name", explode_outer(first_category))
    industry = when(col("category_name").isNull(), UNKNOWN_INDUSTRY).otherwise(
        col(INDUSTRY)
    )
    return (
        map_industries(categorized, industry_map)
        .withColumn(INDUSTRY, industry)
        .drop("category_name")
    )


def links_with_industry(star: StarSchema, industry_map: DataFrame) -> DataFrame:
    """Return one row per link and category name, with its industry (null for unknown categories)."""
    named_links = star.links.join(star.categories, "category_id", "left")
    industry = when(col("category_name").isNotNull(), col(INDUSTRY))
    return map_industries(named_links, industry_map).select(
        *star.links.columns, industry.alias(INDUSTRY)
    )


def primary_industries(star: StarSchema, industry_map: DataFrame) -> DataFrame:
    """Return the industry of the first known category listed for each linked job id.

    Ties are broken by industry name, ascending. Links stored without a `list_position` column
    are ordered by category id.
    """
    links = links_with_industry(star, industry_map)
    valid_links = links.filter(col("job_id").isNotNull() & col(INDUSTRY).isNotNull())
    job_id = col("job_id").alias(JOB_ID)
    if not has_columns(star.links, "list_position"):
        first_industry = F.min(struct("category_id", INDUSTRY))[INDUSTRY]
        return valid_links.groupBy(job_id).agg(first_industry.alias(INDUSTRY))

    # Pack the list position and industry index into one bigint to avoid a sort-based aggregation.
    industry_names = array_union(collect_set(INDUSTRY), lit([UNMAPPED_INDUSTRY]))
    industries = industry_map.agg(sort_array(industry_names)).scalar()
    position_bits = shiftleft(coalesce("list_position", lit(-1)).cast("bigint"), 32)
    packed_key = position_bits + array_position(industries, col(INDUSTRY))
    min_keys = (
        valid_links.withColumn("packed", packed_key)
        .groupBy(job_id)
        .agg(F.min("packed").alias("packed"))
    )
    industry_index = pmod("packed", lit(2**32)).cast("int")
    return min_keys.select(
        JOB_ID, element_at(industries, industry_index).alias(INDUSTRY)
    )


def enrich_jobs(star: StarSchema, industry_map: DataFrame) -> DataFrame:
    """Add `experience_level` and `industry` to every job without dropping or duplicating rows."""
    industries = primary_industries(star, industry_map)
    enriched = splittable_join(with_level(star.jobs), industries, [JOB_ID], "left")
    return enriched.fillna({INDUSTRY: UNKNOWN_INDUSTRY})
