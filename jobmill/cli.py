"""Command-line interface: `python -m jobmill <command> ...`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from jobmill.commands import ARGUMENTS, COMMANDS, CommandResult
from jobmill.display import format_for_display
from jobmill.plans.result import JobResult
from jobmill.queries.catalog import get_all_queries
from jobmill.rules import CLEANING_RULES, SALARY_RULES, load_rules
from jobmill.session import build_session
from jobmill.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input or config, print an error and return exit status 1."""
    args = build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in get_all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobmill").setLevel(logging.INFO)
    try:
        rules = load_rules(args.rules) if args.rules else (CLEANING_RULES, SALARY_RULES)
        args.cleaning_rules, args.salary_rules = rules
        spark = build_session(f"jobmill {args.command}", dict(args.conf))
        _print_result(COMMANDS[args.command].run(spark, args), args)
    except (OSError, ValueError, AnalysisException) as error:
        # Keep only the first line, because Spark appends the full query plan to its errors.
        message = str(error).strip().partition("\n")[0]
        print(f"jobmill: {message}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in `COMMANDS`."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--rules", metavar="FILE", help="TOML file with other thresholds"
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="rows to print of each table"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )

    parser = argparse.ArgumentParser(
        prog="jobmill", description="Job-posting analytics on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, command in COMMANDS.items():
        summary = command.run.__doc__
        subcommand = subcommands.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        for argument in command.arguments:
            subcommand.add_argument(argument, **ARGUMENTS[argument])
    subcommands.add_parser("list-queries", help="List the ready-made queries.")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _print_result(result: CommandResult, args: argparse.Namespace) -> None:
    """Print the job's reports if it has any, otherwise the first rows of the result table."""
    if isinstance(result, JobResult):
        reports = {
            name: format_for_display(name, report)
            for name, report in result.reports.items()
        }
        tables = reports or {"result": result.table}
    elif isinstance(result, DataFrame):
        tables = {"result": write_table(result, args.save) if args.save else result}
    else:
        tables = {"result": result.result()}
    for name, table in tables.items():
        print(name)
        table.show(args.rows, truncate=60)
