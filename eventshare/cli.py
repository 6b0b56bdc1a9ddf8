"""Command line: ``eventshare JOB DATA_DIR [options]``. Options come from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from eventshare.plans.catalog import Job, get_all_jobs

_PURPOSE = "Measure how the share of chosen news events changes."


def iso_date(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, or ``today`` as the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the parameters after the session and data directory; keyword-only ones are hooks."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    flag = name.replace("_", "-")
    is_optional = get_origin(arg_type) is UnionType
    if is_optional:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    options: dict[str, Any] = {}
    if get_origin(arg_type) in (Sequence, tuple):
        options["nargs"], arg_type = "*", get_args(arg_type)[0]
    if arg_type is bool:
        options["action"] = argparse.BooleanOptionalAction
    elif get_origin(arg_type) is Literal:
        options["choices"] = get_args(arg_type)
    else:
        options["type"] = {date: iso_date, datetime: datetime.fromisoformat}.get(
            arg_type, arg_type
        )
    default_text = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        f"--{flag}", default=default, help=f"default: {default_text}", **options
    )
    if is_optional and default is not None:
        parser.add_argument(
            f"--any-{flag}",
            dest=name,
            action="store_const",
            const=None,
            help=f"lift --{flag}",
        )


def _read_option(args: argparse.Namespace, name: str, default: Any) -> Any:
    if is_dataclass(default):
        field_names = [field.name for field in fields(default)]
        return type(default)(
            *(_read_option(args, n, getattr(default, n)) for n in field_names)
        )
    value = getattr(args, name)
    return tuple(value) if isinstance(value, list) else value


def build_parser(
    jobs: Mapping[str, Job] | None = None, purpose: str = _PURPOSE
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to all jobs in the catalog."""
    parser = argparse.ArgumentParser(prog="eventshare", description=purpose)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=doc, allow_abbrev=False
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to new Parquet files"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=100, help="default: 100"
        )
        for param in _get_job_parameters(job):
            if param.kind is param.KEYWORD_ONLY:
                command.set_defaults(**{param.name: param.default})
            else:
                _add_option(command, param.name, param.annotation, param.default)
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments from the parsed command line."""
    return {
        param.name: _read_option(args, param.name, param.default)
        for param in _get_job_parameters(args.job)
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    purpose: str = _PURPOSE,
) -> None:
    """Run one job, and print or save its result."""
    parser = build_parser(jobs, purpose)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("eventshare").setLevel(logging.INFO)
    try:
        job_kwargs = get_job_kwargs(args)
        spark = (
            SparkSession.builder.appName(f"eventshare {args.job.__name__}")
            .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
            .getOrCreate()
        )
        result = args.job(spark, args.data_dir, **job_kwargs)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"eventshare: {error}\n")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
