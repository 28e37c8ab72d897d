"""Command-line interface."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagebasket.analysis import report
from wagebasket.marts import wage_price
from wagebasket.marts.incremental import IncrementalMart
from wagebasket.plans.catalog import JOBS, writes_tables
from wagebasket.plans.questions import publish_catalog
from wagebasket.plans.study import Study
from wagebasket.session import build_session

SOURCE_HELP = "folder of the source tables, or catalog:<database>"
MARTS_HELP = "folder of the stored marts"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display or write the resulting DataFrame."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:36}{job.__doc__.splitlines()[0]}")
        return
    if args.command == "run" and args.target and not writes_tables(args.job):
        parser.error(f"{args.job} stores no tables; use --output to keep its result")
    if args.command == "run" and writes_tables(args.job) and not args.target:
        parser.error(f"{args.job} stores tables; name their folder with --target")
    result = args.action(build_session(args.master), args)
    if args.output:
        result.write.save(args.output, args.format, header=True, escape='"')
    else:
        result.show(args.rows, truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {"target": args.target} if args.target else {}
    return JOBS[args.job](spark, args.source, **options)


def _refresh_mart(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    study = Study(spark, args.source)
    mart = IncrementalMart(spark, args.marts, *study.code_lists)
    mart.advance(*study.tables("payroll", "price_obs"), args.until or datetime.max)
    return mart.read()


def _write_answers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.question:
        return report.deliver_answer(spark, args.marts, args.answers, args.question)
    return report.write_answers(spark, args.marts, args.answers)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publish_catalog(spark, args.source, database=args.database)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return wage_price.lookup(spark, args.marts, args.branch)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report.register_views(spark, args.marts)
    return spark.sql(args.query)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )
    common_parser.add_argument("--output", help="a new folder to write the result to")
    common_parser.add_argument(
        "--format", choices=["parquet", "orc", "csv"], default="parquet"
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(
        "wagebasket", description="Wage, food price and GDP analytics"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(action=handler)
        return subparser

    run = add_command("run", _run_job, "run a job on the source tables")
    run.add_argument("job", choices=JOBS, metavar="job", help="a name from the list")
    run.add_argument("source", help=SOURCE_HELP)
    run.add_argument("--target", help="folder for the tables that the job stores")

    refresh = add_command(
        "refresh", _refresh_mart, "merge newly loaded rows into the wage and price mart"
    )
    refresh.add_argument("source", help=SOURCE_HELP)
    refresh.add_argument("marts", help=MARTS_HELP)
    refresh.add_argument(
        "until",
        nargs="?",
        type=datetime.fromisoformat,
        help="take only rows loaded before this",
    )

    answer = add_command(
        "answer", _write_answers, "answer the five research questions from stored marts"
    )
    answer.add_argument("marts", help=MARTS_HELP)
    answer.add_argument("answers", help="folder for the result tables")
    answer.add_argument(
        "--question", type=int, choices=report.QUESTIONS, help="only this one"
    )

    publish = add_command(
        "publish", _publish, "publish both marts and both views in the catalog"
    )
    publish.add_argument("source", help=SOURCE_HELP)
    publish.add_argument("database", help="the database to publish them in")

    lookup = add_command(
        "lookup", _lookup, "fetch industries from the stored wage and price mart"
    )
    lookup.add_argument("marts", help=MARTS_HELP)
    lookup.add_argument("branch", nargs="+", help="industry names, in any case")

    sql = add_command(
        "sql", _sql, "query the stored marts and the 18 results with Spark SQL"
    )
    sql.add_argument("marts", help=MARTS_HELP)
    sql.add_argument(
        "query", help="may use wage_price_mart, gdp_mart and the results by name"
    )
    return parser
