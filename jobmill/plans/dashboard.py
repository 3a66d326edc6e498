"""Dashboard job and ad hoc SQL queries over the job database."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators import market
from jobmill.operators.frames import has_columns
from jobmill.operators.normalize import StarSchema
from jobmill.plans.result import JobResult, write_reports
from jobmill.schema import YEARS_EXPERIENCE
from jobmill.sources.star import read_star, register_views
from jobmill.sources.tables import read_industry_map

# Post-load sanity check, using the dashboard's table and column names.
LOAD_CHECK_SQL = """
SELECT c.Cat_ID AS cat_id,
       c.Cat_Name AS cat_name,
       c.Sector AS sector,
       coalesce(used.links, 0) AS links,
       (SELECT count(*) FROM Jobs) AS total_jobs,
       (SELECT count(*) FROM JobCategories) AS total_links
FROM Categories c
LEFT JOIN (SELECT Cat_ID, count(*) AS links FROM JobCategories GROUP BY Cat_ID) used
       ON used.Cat_ID = c.Cat_ID
"""


def open_database(
    spark: SparkSession, database: str, industry_map_path: str | None = None
) -> StarSchema:
    """Read the star schema, using industries as sectors if `categories` has no sector column."""
    star = read_star(spark, database)
    if has_columns(star.categories, "sector"):
        return star
    return market.with_sectors(star, read_industry_map(spark, industry_map_path))


def run_dashboard(
    spark: SparkSession,
    database: str,
    output: str,
    *,
    industry_map_path: str | None = None,
) -> JobResult:
    """Write all dashboard tables. The result table is the sector report, largest sector first."""
    star = open_database(spark, database, industry_map_path)
    reports = {
        "headline_metrics": market.headline_metrics(star.jobs, star.categories),
        "sector_categories": market.list_categories_by_sector(star.categories),
        "sector_status": market.build_sector_status_report(star),
    }
    if has_columns(star.jobs, YEARS_EXPERIENCE):
        reports["experience_histogram"] = market.experience_histogram(star.jobs)
    written = write_reports(spark, reports, output)
    return JobResult(market.sort_sectors_by_size(written["sector_status"]), written)


def run_sql(
    spark: SparkSession,
    database: str,
    statement: str = LOAD_CHECK_SQL,
    *,
    industry_map_path: str | None = None,
) -> DataFrame:
    """Run a SQL statement against the star schema, using either its own or the dashboard's names."""
    register_views(open_database(spark, database, industry_map_path))
    return spark.sql(statement)
