"""Command-line interface: ``python -m farflung JOB`` runs any job, with its options as flags."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from farflung import reporting, workspace
from farflung.plans import (
    clustering,
    conn_scoring,
    detection,
    exploration,
    fact_scoring,
    loading,
    profiling,
    sweeps,
    tuning,
    vectors,
)
from farflung.session import build_session
from farflung.sources.tables import TextFiles
from farflung.streaming import alerts, centres, ingest, monitoring

_JOB_MODULES = (
    loading,
    profiling,
    vectors,
    exploration,
    sweeps,
    tuning,
    clustering,
    detection,
    fact_scoring,
    conn_scoring,
    ingest,
    alerts,
    monitoring,
    centres,
)

Job = Callable[..., DataFrame]


def find_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public ``(spark, tables) -> DataFrame`` functions in ``modules``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
        and typing.get_type_hints(function).get("return") is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "farflung", description="Find outliers by clustering."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--tables", metavar="FOLDER", help="folder of NAME.parquet tables"
        )
        source.add_argument(
            "--lines",
            dest="tables",
            type=TextFiles,
            metavar="PATH",
            help="raw text file or folder",
        )
        subparser.add_argument(
            "--output", metavar="FOLDER", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--quiet", action="store_true", help="skip the side reports"
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a flag for each keyword-only parameter of ``job``, with the same type and default."""
    hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + name.replace("_", "-"),
                type=(typing.get_args(hints[name]) or [hints[name]])[0],
                nargs="+" if typing.get_origin(hints[name]) is Sequence else None,
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required
                    else f"default: {_format_default(name, parameter.default)}"
                ),
            )


def _format_default(name: str, default: object) -> str:
    if name == "folder":
        return "a new folder under spark.checkpoint.dir"
    return (
        " ".join(map(str, default)) if isinstance(default, Sequence) else str(default)
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run one job, print its reports, and write or print its full result."""
    options = vars(build_parser(modules).parse_args(argv))
    job, tables, output = (options.pop(name) for name in ("job", "tables", "output"))
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    workspace.logger.setLevel(logging.INFO)
    reporting.logger.setLevel(logging.WARNING if options.pop("quiet") else logging.INFO)

    result_df = job(build_session(job.__name__), tables, **options)
    if output:
        result_df.write.parquet(output)
    else:
        for page in reporting.pages(result_df):
            print(page)
