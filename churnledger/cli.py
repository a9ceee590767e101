"""Command-line interface: one subcommand per job, with its keyword-only parameters as flags."""

import argparse
import inspect
import json
import logging
import posixpath
import typing
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType

from churnledger.functions.scores import Scorecard
from churnledger.jobs import Job, all_jobs
from churnledger.plans.views import run_sql
from churnledger.session import build_session
from churnledger.sources.csv_files import write_single_csv
from churnledger.sources.workspace import discard_intermediates


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("churnledger").setLevel(logging.INFO)

    spark = build_session()
    try:
        result_df = job(spark=spark, **options)
        if result_path and result_path.endswith(".csv"):
            directory, name = posixpath.split(result_path.removesuffix(".csv"))
            write_single_csv(result_df, directory or ".", name)
        elif result_path:
            result_df.write.parquet(result_path)
        else:
            result_df.show(truncate=40)
    finally:
        discard_intermediates(spark)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with subcommands, flags and help from the jobs' signatures and docstrings.

    Defaults to the subscription jobs and `sql`. Jobs that write tables require `--output-dir`,
    since otherwise their output could not be located or resumed.
    """
    parser = argparse.ArgumentParser(prog="churnledger", description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, job: Job) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--result",
            metavar="PATH",
            help="save the result to this new folder, or .csv file",
        )
        return command

    if jobs is None:
        sql_command = add_command("sql", run_sql)
        sql_command.add_argument("statement")
        sql_command.add_argument(
            "--as-of", help="default: today", **_argument_options(date)
        )
    for name, job in sorted((jobs or all_jobs()).items()):
        command = add_command(name, job)
        for param in inspect.signature(job).parameters.values():
            if param.name == "output_dir":
                command.add_argument(
                    "--output-dir", required=True, help="where to store tables"
                )
            elif param.kind is param.KEYWORD_ONLY:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help="default: %(default)s",
                    **_argument_options(param.annotation),
                )
    return parser


def _argument_options(annotation) -> dict:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (UnionType, typing.Union):
        return _argument_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_argument_options(type_args[0])}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is Scorecard:
        return {"type": lambda text: Scorecard(**json.loads(text)), "metavar": "JSON"}
    if annotation is date:
        return {"type": _parse_date, "metavar": "YYYY-MM-DD|today"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
