"""CLI command handlers and their arguments. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.cleaning import TIERS
from jobmill.operators.drift import drift_report
from jobmill.operators.integrity import look_up_jobs_by_category, look_up_jobs_by_id
from jobmill.plans import chains, modeling, review, updates
from jobmill.plans.cleaning import run_cleaning
from jobmill.plans.dashboard import LOAD_CHECK_SQL, run_dashboard, run_sql
from jobmill.plans.ingest import open_postings, run_export, run_ingest
from jobmill.plans.normalize import run_normalize
from jobmill.plans.result import JobResult
from jobmill.plans.salary import run_salary_analysis
from jobmill.queries.catalog import get_all_queries
from jobmill.schema import JOB_ID, POSTING_SCHEMA
from jobmill.sources.star import read_star
from jobmill.sources.tables import read_denylist, read_industry_map, read_table
from jobmill.streaming import daily, loader, screening, sector_counts
from jobmill.streaming.runtime import RunningJob, read_feed

CommandResult = JobResult | RunningJob | DataFrame
Runner = Callable[[SparkSession, Namespace], CommandResult]


class Command(NamedTuple):
    """A command handler and the names of the `ARGUMENTS` it accepts."""

    run: Runner
    arguments: tuple[str, ...]


ARGUMENTS = {
    "exports": {"help": "CSV file, or folder of CSV files"},
    "postings": {"help": "Parquet table of postings"},
    "source": {"help": "postings, as a Parquet table or as CSV"},
    "database": {"help": "folder with the jobs, job_categories and categories tables"},
    "feed": {"help": "Parquet file or folder with versions of postings"},
    "model": {"help": "the salary_model folder that train-salaries wrote"},
    "output": {"help": "folder to write into"},
    "statement": {
        "help": "Spark SQL, or a load check",
        "nargs": "?",
        "default": LOAD_CHECK_SQL,
    },
    "ids": {"help": "posting ids", "nargs": "+"},
    "category_ids": {"help": "category ids", "nargs": "+", "type": int},
    "name": {"help": "a name from list-queries"},
    "data_dir": {"help": "folder of Parquet tables"},
    "--denylist": {"help": "Parquet table of posting ids to drop"},
    "--industry-map": {"help": "Parquet table with the industry of each category name"},
    "--id-column": {"help": "the column that identifies a posting", "default": JOB_ID},
    "--tier": {"help": "the tier to load", "choices": TIERS},
    "--single-line": {"help": "no field holds a line break", "action": "store_true"},
    "--sampled-types": {
        "help": "choose compact types from the data",
        "action": "store_true",
    },
    "--no-profile": {"help": "skip the data-quality reports", "action": "store_true"},
    "--interval": {
        "help": "keep running, and look for input this often, like '1 minute'"
    },
    "--save": {"help": "write the whole result to this Parquet table"},
}

COMMANDS: dict[str, Command] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Runner], Runner]:
    def register(handler: Runner) -> Runner:
        COMMANDS[name] = Command(handler, arguments)
        return handler

    return register


@_register_command("ingest", "exports", "output", "--single-line", "--sampled-types")
def _ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load CSV exports into a typed table, quarantining malformed records."""
    options = {"multiline": not args.single_line, "sampled_types": args.sampled_types}
    return run_ingest(spark, args.exports, args.output, **options)


@_register_command("export", "postings", "output")
def _export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export a table as spreadsheet-friendly CSV."""
    return run_export(spark, args.postings, args.output)


@_register_command("clean", "source", "output", "--denylist", "--no-profile")
def _clean(spark: SparkSession, args: Namespace) -> CommandResult:
    """Profile and clean raw postings, and write tiers A, B and C."""
    return run_cleaning(
        spark,
        args.source,
        args.output,
        denylist_path=args.denylist,
        rules=args.cleaning_rules,
        profile=not args.no_profile,
    )


@_register_command("rejects", "source", "output", "--denylist")
def _rejects(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write the postings rejected by cleaning, partitioned by reason."""
    postings = open_postings(spark, args.source, args.output, POSTING_SCHEMA.names)
    denylist = read_denylist(spark, args.denylist)
    return review.run_rejects(postings, denylist, args.output, args.cleaning_rules)


@_register_command("normalize", "source", "output", "--id-column")
def _normalize(spark: SparkSession, args: Namespace) -> CommandResult:
    """Build the job database from raw postings or from a cleaned tier."""
    return run_normalize(spark, args.source, args.output, id_column=args.id_column)


@_register_command("dashboard", "database", "output", "--industry-map")
def _dashboard(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report key metrics, and postings by sector, status and experience."""
    return run_dashboard(
        spark, args.database, args.output, industry_map_path=args.industry_map
    )


@_register_command("salaries", "database", "output", "--industry-map")
def _salaries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Remove salary outliers, report by level and industry, and write the modeling extract."""
    options = {"industry_map_path": args.industry_map, "rules": args.salary_rules}
    return run_salary_analysis(spark, args.database, args.output, **options)


@_register_command(
    "sector-chain", "exports", "output", "--tier", "--denylist", "--industry-map"
)
def _sector_chain(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the resumable pipeline from CSV exports to the sector report (tier A by default)."""
    return chains.run_sector_chain(
        spark,
        args.exports,
        args.output,
        args.tier or "A",
        denylist_path=args.denylist,
        industry_map_path=args.industry_map,
        cleaning_rules=args.cleaning_rules,
    )


@_register_command(
    "salary-chain", "postings", "output", "--tier", "--denylist", "--industry-map"
)
def _salary_chain(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the resumable pipeline from raw postings to salaries by industry (tier B by default)."""
    return chains.run_salary_chain(
        spark,
        args.postings,
        args.output,
        args.tier or "B",
        denylist_path=args.denylist,
        industry_map_path=args.industry_map,
        cleaning_rules=args.cleaning_rules,
        salary_rules=args.salary_rules,
    )


@_register_command("sql", "database", "statement", "--industry-map", "--save")
def _sql(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a SQL statement against the job database."""
    return run_sql(
        spark, args.database, args.statement, industry_map_path=args.industry_map
    )


@_register_command("lookup", "database", "ids", "--save")
def _lookup(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fetch stored postings and their category links by id."""
    return look_up_jobs_by_id(read_star(spark, args.database), args.ids)


@_register_command("lookup-categories", "database", "category_ids", "--save")
def _lookup_categories(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fetch the stored postings in the given categories."""
    return look_up_jobs_by_category(
        read_star(spark, args.database, by_category=True), args.category_ids
    )


@_register_command("drift", "postings", "database", "--industry-map", "--save")
def _drift(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report distribution drift between a new export and the job database."""
    export = read_table(spark, args.postings)
    star = read_star(spark, args.database)
    industry_map = read_industry_map(spark, args.industry_map)
    return drift_report(export, star, industry_map, args.salary_rules).orderBy(
        "measure", "bucket"
    )


@_register_command("update", "database", "feed", "output")
def _update(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge a batch of the feed into a versioned copy of the job database."""
    star = read_star(spark, args.database)
    feed = read_table(spark, args.feed)
    return updates.run_database_update(star, feed, args.output)


@_register_command("train-salaries", "database", "output", "--industry-map")
def _train_salaries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Train and save the salary model, and report its error on recent postings."""
    options = {"industry_map_path": args.industry_map, "rules": args.salary_rules}
    return modeling.run_salary_training(spark, args.database, args.output, **options)


@_register_command("score-salaries", "database", "model", "output", "--industry-map")
def _score_salaries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Predict salaries with a saved model."""
    options = {"industry_map_path": args.industry_map, "rules": args.salary_rules}
    return modeling.run_salary_scoring(
        spark, args.database, args.model, args.output, **options
    )


@_register_command("suggest-categories", "postings", "output")
def _suggest_categories(spark: SparkSession, args: Namespace) -> CommandResult:
    """Suggest a category for postings whose category cell is blank or unparseable."""
    return modeling.run_category_suggestions(
        read_table(spark, args.postings), args.output
    )


@_register_command("standardize-titles", "postings", "output")
def _standardize_titles(spark: SparkSession, args: Namespace) -> CommandResult:
    """Group titles into occupations, and report salaries by occupation."""
    postings = read_table(spark, args.postings)
    return modeling.run_title_standardization(postings, args.output, args.salary_rules)


@_register_command("stream-normalize", "exports", "output", "--interval")
def _stream_normalize(spark: SparkSession, args: Namespace) -> CommandResult:
    """Incrementally load new CSV files from a directory into a job database."""
    return loader.start_normalizing(
        spark, args.exports, args.output, interval=args.interval
    )


@_register_command("stream-clean", "feed", "output", "--denylist", "--interval")
def _stream_clean(spark: SparkSession, args: Namespace) -> CommandResult:
    """Route each incoming posting version to its tier or to quarantine."""
    feed = read_feed(spark, args.feed)
    denylist = read_denylist(spark, args.denylist)
    options = {"rules": args.cleaning_rules, "interval": args.interval}
    return screening.start_cleaning(feed, denylist, args.output, **options)


@_register_command("stream-alerts", "feed", "database", "output", "--interval")
def _stream_alerts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Flag incoming salaries outside the bounds learned from the stored jobs."""
    feed = read_feed(spark, args.feed)
    jobs = read_star(spark, args.database).jobs
    options = {"rules": args.salary_rules, "interval": args.interval}
    return screening.start_salary_alerts(feed, jobs, args.output, **options)


@_register_command("stream-sectors", "feed", "output", "--industry-map", "--interval")
def _stream_sectors(spark: SparkSession, args: Namespace) -> CommandResult:
    """Maintain running counts of postings by sector and status."""
    feed = read_feed(spark, args.feed)
    industry_map = read_industry_map(spark, args.industry_map)
    return sector_counts.start_sector_status(
        feed, industry_map, args.output, interval=args.interval
    )


@_register_command("stream-salaries", "feed", "output", "--interval")
def _stream_salaries(spark: SparkSession, args: Namespace) -> CommandResult:
    """Maintain daily posting volume and mean salary by experience level."""
    options = {"rules": args.salary_rules, "interval": args.interval}
    return daily.start_daily_salaries(
        read_feed(spark, args.feed), args.output, **options
    )


@_register_command("stream-quality", "feed", "output", "--interval")
def _stream_quality(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run the data-quality checks on the feed, grouped by arrival date."""
    feed = read_feed(spark, args.feed)
    return daily.start_quality_monitor(feed, args.output, interval=args.interval)


@_register_command("query", "name", "data_dir", "--save")
def _query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a predefined query with the default rules."""
    queries = get_all_queries()
    if args.name not in queries:
        raise ValueError(f"there is no query {args.name!r}; see list-queries")
    return queries[args.name](spark, args.data_dir)
