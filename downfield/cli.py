"""Command-line interface: `python -m downfield JOB DATA_DIR [options]`.

Each job is a subcommand, and its optional parameters become that subcommand's options. A dataclass
parameter is expanded into one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from downfield.catalog import JOBS, Job
from downfield.runtime.files import write_table
from downfield.runtime.session import get_session


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, then optionally save and print its result."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options["job"]
    show_rows = options["show"]
    output_path = options["save"]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("downfield").setLevel(logging.INFO)

    job = jobs[job_name]
    data_dir = options["data_dir"]
    spark = get_session(SparkSession.builder.appName(f"downfield {job_name}"))
    result_df = job(spark, data_dir, **_build_arguments(job, options))
    if output_path:
        result_df = write_table(result_df, output_path)
    if show_rows:
        result_df.show(show_rows)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="downfield", description="Run a job on landed tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder with a <table>.parquet for each table"
        )
        subparser.add_argument(
            "--show", type=int, default=25, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        _add_options(subparser, job)
    return parser


def _optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _optional_parameters(function):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_kwargs(parameter.annotation),
            )


def _build_arguments(
    function: Callable, options: dict[str, object]
) -> dict[str, object]:
    kwargs = {}
    for parameter in _optional_parameters(function):
        if dataclasses.is_dataclass(config_cls := parameter.annotation):
            kwargs[parameter.name] = config_cls(**_build_arguments(config_cls, options))
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _argparse_kwargs(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = typing.get_origin(annotation)
    if origin in (types.UnionType, typing.Union):
        return _argparse_kwargs(typing.get_args(annotation)[0])
    if origin is Sequence:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": annotation}
