"""Command-line interface: ``python -m offblock <command> ...``."""

import argparse
import ast
import datetime as dt
import inspect
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import SparkSession

from offblock.catalog import JOBS
from offblock.operators.sampling import PERCENTAGES
from offblock.plans.preparation import clean_csv, resize_csv
from offblock.plans.reports import (
    DEFAULT_FLIGHTS_PATH,
    REPORT_KINDS,
    run_report,
    write_band_file,
    write_table_report,
    write_text_report,
)
from offblock.session import build_session
from offblock.sinks.datasets import write_parquet
from offblock.sources.lines import read_lines
from offblock.sources.raw_csv import stream_raw_csv
from offblock.sources.tables import query_flights
from offblock.streaming.ingestion import clean_flights_writer
from offblock.streaming.runtime import run_available_now


def _run_clean_command(spark: SparkSession, args: argparse.Namespace) -> str:
    clean_csv(spark, args.source, args.output)
    return f"{args.output}_parquet and {args.output}_csv"


def _run_sample_command(spark: SparkSession, args: argparse.Namespace) -> str:
    resize_csv(spark, args.source, args.location, args.percentages)
    return args.location


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> str:
    if args.source:
        resize_csv(spark, args.source, args.location, [args.percentage])
    return run_report(spark, args.kind, args.percentage, args.location)


def _summary(spark: SparkSession, args: argparse.Namespace) -> str:
    path = f"{args.output_dir}/carrier_origin"
    write_text_report(read_lines(spark, args.lines), path, f"{path}.txt", args.strict)
    return f"{path} and {path}.txt"


def _run_bands_command(spark: SparkSession, args: argparse.Namespace) -> str:
    path = f"{args.output_dir}/origin_month_file"
    write_band_file(spark, path, f"{path}.txt", args.flights)
    return f"{path} and {path}.txt"


def _run_table_command(spark: SparkSession, args: argparse.Namespace) -> str:
    path = f"{args.output_dir}/origin_month"
    write_table_report(spark, path, f"{path}.txt", args.flights)
    return f"{path} and {path}.txt"


def _sql(spark: SparkSession, args: argparse.Namespace) -> str:
    path = f"{args.output_dir}/results/sql"
    write_parquet(
        query_flights(spark, args.flights, args.statement, dict(args.set)), path
    )
    return path


def _run_watch_command(spark: SparkSession, args: argparse.Namespace) -> str:
    writer = clean_flights_writer(stream_raw_csv(spark, args.source), args.output)
    if args.every:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)
    return f"{args.output}/flights_parquet and {args.output}/flights_csv"


def _run_job_command(spark: SparkSession, args: argparse.Namespace) -> str:
    job = JOBS[args.name]
    path = f"{args.output_dir}/results/{args.name}"
    options = dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = args.output_dir
    write_parquet(job(spark, args.data_dir, **options), path)
    return path


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, trying a Python literal, then an ISO date, then a plain string."""
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    for parse in (ast.literal_eval, dt.date.fromisoformat):
        with suppress(ValueError, SyntaxError):
            return name, parse(value)
    return name, value


def _path(text: str) -> str:
    path = text.rstrip("/")
    if not path:
        raise argparse.ArgumentTypeError("a path is required")
    return path


def _get_job_parameters(job_name: str) -> list[str]:
    parameters = inspect.signature(JOBS[job_name]).parameters
    return [
        name for name in parameters if name not in ("spark", "data_dir", "output_dir")
    ]


def _format_job_list() -> str:
    def format_job(name: str) -> str:
        usage = " ".join(
            [name, *(f"[{parameter}]" for parameter in _get_job_parameters(name))]
        )
        return f"  {usage}\n      {JOBS[name].__doc__.splitlines()[0]}"

    return "jobs, with the parameters for --set:\n" + "\n".join(map(format_job, JOBS))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        "offblock", description="Flight delay analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    source_help = "a raw CSV file with a header, or a folder or pattern of them"

    clean = subparsers.add_parser(
        "clean", help="clean raw CSV files into Parquet and CSV copies"
    )
    clean.add_argument("source", type=_path, help=source_help)
    clean.add_argument(
        "output", type=_path, help="OUTPUT_parquet and OUTPUT_csv are replaced"
    )
    clean.set_defaults(run=_run_clean_command)

    sample = subparsers.add_parser(
        "sample", help="prepare cleaned data sets of the given sizes"
    )
    sample.add_argument("source", type=_path, help=source_help)
    sample.add_argument("location", type=_path, help="the folder for the data sets")
    sample.add_argument("percentages", type=int, nargs="+", choices=PERCENTAGES)
    sample.set_defaults(run=_run_sample_command)

    report = subparsers.add_parser(
        "report", help="run a report on a prepared data set and log it"
    )
    report.add_argument("kind", choices=REPORT_KINDS)
    report.add_argument("percentage", type=int, choices=PERCENTAGES)
    report.add_argument("location", type=_path, help="the folder with the data sets")
    report.add_argument(
        "--source", type=_path, help="prepare the data set from these files first"
    )
    report.set_defaults(run=_run_report_command)

    summary = subparsers.add_parser(
        "summary", help="write the carrier summary of any text lines"
    )
    summary.add_argument(
        "lines", type=_path, help="a headerless text file or a folder of them"
    )
    summary.add_argument(
        "output_dir", type=_path, help="the report goes to carrier_origin in here"
    )
    summary.add_argument(
        "--strict", action="store_true", help="stop on a bad month or flag"
    )
    summary.set_defaults(run=_summary)

    bands = subparsers.add_parser(
        "bands", help="write the band report of any Parquet flights"
    )
    bands.add_argument("flights", type=_path, nargs="?", default=DEFAULT_FLIGHTS_PATH)
    bands.add_argument(
        "output_dir", type=_path, help="the file goes to origin_month_file in here"
    )
    bands.set_defaults(run=_run_bands_command)

    table = subparsers.add_parser(
        "table", help="declare any Parquet flights a table and report it"
    )
    table.add_argument("flights", type=_path, help="the location of the table")
    table.add_argument(
        "output_dir", type=_path, help="the report goes to origin_month in here"
    )
    table.set_defaults(run=_run_table_command)

    sql = subparsers.add_parser("sql", help="run your own SQL on any Parquet flights")
    sql.add_argument(
        "flights", type=_path, help="the statement sees them as the view flights"
    )
    sql.add_argument("statement", help="a query, in which :NAME stands for a parameter")
    sql.add_argument(
        "output_dir", type=_path, help="the result goes to results/sql in here"
    )
    sql.set_defaults(run=_sql)

    watch = subparsers.add_parser(
        "watch", help="clean the raw CSV files that are new in a folder"
    )
    watch.add_argument("source", type=_path, help="the folder in which files land")
    watch.add_argument(
        "output", type=_path, help="the folder with the copies to add to"
    )
    watch.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running and look again"
    )
    watch.set_defaults(run=_run_watch_command)

    job = subparsers.add_parser(
        "job",
        help="run any job on a folder of tables",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("data_dir", type=_path, help="the folder with the tables")
    job.add_argument(
        "output_dir", type=_path, help="the result goes to results/NAME in here"
    )
    job.set_defaults(run=_run_job_command)

    for subparser in (sql, job):
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter, such as k=5, edges=0,15,60, strict=True or cutoff=2024-07-01",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output location."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _run_job_command and not set(dict(args.set)) <= set(
        _get_job_parameters(args.name)
    ):
        parser.error(
            f"the parameters of {args.name} are {_get_job_parameters(args.name)}"
        )
    print("wrote", args.run(build_session(), args))
