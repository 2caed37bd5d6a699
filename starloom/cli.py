"""Command-line interface: ``python -m starloom JOB --source FOLDER [--target FOLDER] [job options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from starloom.jobs import JOBS, JOBS_BY_CATEGORY
from starloom.operators.checks import Check
from starloom.session import build_session
from starloom.sources.json_fields import Field


def _check(text: str) -> Check:
    expected, sql = text.split("=", 1)
    return Check(sql, sql, int(expected))


def _field(text: str) -> Field:
    return Field(*text.split(":"))


# argparse options for job parameters that aren't plain strings or numbers.
_SPECIAL_OPTIONS = {
    "checks": {"type": _check, "nargs": "+", "metavar": "EXPECTED=SQL"},
    "paths": {"type": _field, "nargs": "+", "metavar": "PATH:COLUMN[:KIND]"},
    "load_model": {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def _argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.name in _SPECIAL_OPTIONS:
        return _SPECIAL_OPTIONS[parameter.name]
    options = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"help": f"default: {parameter.default}"}
    )
    if parameter.annotation is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    types = (parameter.annotation, *get_args(parameter.annotation))
    options["type"] = next(
        (numeric_type for numeric_type in (int, float) if numeric_type in types), str
    )
    return (
        options | {"nargs": "*"}
        if get_origin(parameter.annotation) is Sequence
        else options
    )


def summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    epilog = "\n\n".join(
        "\n".join(
            [f"{category}:", *(f"  {job.__name__:<32}{summary(job)}" for job in jobs)]
        )
        for category, jobs in JOBS_BY_CATEGORY.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "starloom", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_argument_options(parameter)
            )
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result as Parquet or show it."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    if not arguments.keys() & {"source", "target"}:
        parser.error("give --source to load from, or --target to answer from")
    job_name, output, master = (
        arguments.pop(name) for name in ("job", "output", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    result_df = JOBS[job_name](build_session(master), **arguments)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)
