"""Command-line interface: `python -m airshed JOB --input FOLDER --output FOLDER [options]`."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import functools
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import JOBS_BY_SUBJECT, Job
from airshed.session import build_session
from airshed.sources.output import Output
from airshed.sources.schemas import MERGED_HOURLY, PRODUCT_SCHEMAS, TABLE_SCHEMAS
from airshed.sources.tables import MissingColumnsError, MissingTableError, resolve_table

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class Program:
    """A CLI definition: its jobs, input folder tables, and extra tables accepted by `--table`."""

    name: str
    purpose: str
    jobs_by_subject: Mapping[str, Sequence[Job]]
    tables: Sequence[str]
    products: Sequence[str] = ()

    @property
    def jobs(self) -> dict[str, Job]:
        return {
            job.__name__: job for jobs in self.jobs_by_subject.values() for job in jobs
        }


AIRSHED_APP = Program(
    "airshed",
    "Air quality and wildfire smoke jobs.",
    JOBS_BY_SUBJECT,
    tuple(TABLE_SCHEMAS),
    (*PRODUCT_SCHEMAS, MERGED_HOURLY),
)


def main(argv: Sequence[str] | None = None, program: Program = AIRSHED_APP) -> None:
    """Parse the arguments and run the job. User errors exit with a message, not a traceback."""
    parser = build_parser(program)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    spark = build_session(f"airshed {options.job}", options.master, dict(options.conf))
    try:
        result_df = run_job(spark, options, program)
    except (FileExistsError, MissingColumnsError, MissingTableError) as error:
        parser.exit(1, f"{options.job}: {error}\n")
    log.info("%s has written its results to %s", options.job, options.output)
    if options.show:
        result_df.show(options.show, truncate=False)


def run_job(
    spark: SparkSession, options: argparse.Namespace, program: Program = AIRSHED_APP
) -> DataFrame:
    """Run the job. If it has no `output` parameter, write its result under the job's name."""
    job = program.jobs[options.job]
    input_tables = program.tables if options.input else ()
    source = {
        table: resolve_table(options.input, table) for table in input_tables
    } | dict(options.table)
    job_kwargs = {
        name: _get_option_value(options, name, default)
        for name, default in _get_job_defaults(job).items()
    }
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, options.output, **job_kwargs)
    run_output = Output(spark, options.output)
    run_output.require_new(options.job)
    return run_output.write(options.job, job(spark, source, **job_kwargs))


def build_parser(program: Program = AIRSHED_APP) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog=program.name,
        description=f"{program.purpose} `{program.name} JOB --help` explains one.",
        epilog=_format_job_list(program),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below"
    )
    for name, job in program.jobs.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_options(subparser, program)
        for param_name, default in _get_job_defaults(job).items():
            is_option_group = dataclasses.is_dataclass(default)
            for option_name, value in (
                vars(default) if is_option_group else {param_name: default}
            ).items():
                _add_job_option(subparser, option_name, value)
    return parser


def _add_common_options(parser: argparse.ArgumentParser, program: Program) -> None:
    parse_table = functools.partial(_table, known=(*program.tables, *program.products))
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--input", metavar="FOLDER", help="holds <table>.parquet for each table"
    )
    parser.add_argument(
        "--table",
        type=parse_table,
        metavar="NAME=LOCATION",
        help="a table elsewhere",
        **repeatable,
    )
    parser.add_argument(
        "--output", metavar="FOLDER", required=True, help="where to write"
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="also print that many rows"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless the launcher sets it"
    )
    parser.add_argument(
        "--conf", type=_pair, metavar="KEY=VALUE", help="a Spark setting", **repeatable
    )


def _add_job_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option whose type is inferred from its default value."""
    is_multi_value = isinstance(default, tuple)
    sample = next(iter(default), None) if is_multi_value else default
    if isinstance(sample, dt.date):
        converter = type(sample).fromisoformat
    else:
        converter = str if sample is None else type(sample)
    flag = f"--{name.replace('_', '-')}"
    nargs = "+" if is_multi_value else None
    parser.add_argument(
        flag, type=converter, nargs=nargs, default=default, help="default: %(default)s"
    )


def _get_job_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _get_option_value(options: argparse.Namespace, name: str, default: Any) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: getattr(options, field) for field in vars(default)}
        )
    value = getattr(options, name)
    return tuple(value) if isinstance(default, tuple) else value


def _format_job_list(program: Program) -> str:
    lines = []
    for subject, jobs in program.jobs_by_subject.items():
        lines.append(f"\n{subject}:")
        lines += (
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        )
    return "\n".join(lines)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _table(text: str, known: Sequence[str]) -> tuple[str, str]:
    name, location = _pair(text)
    if name not in known:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of the tables {', '.join(known)}"
        )
    return name, location
