"""Command-line interface: ``duewatch <job> <data_dir> [options]``, with one option per job parameter."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from duewatch.errors import GateFailed, InputRefused
from duewatch.plans import (
    chains,
    etl,
    evaluation,
    explanation,
    feature_studies,
    model_studies,
    monitoring,
    outcomes,
    patterns,
    populations,
    preparation,
    quality,
    records,
    review,
    scenarios,
    scoring,
    screening,
    selection,
    training,
)
from duewatch.session import build_session
from duewatch.sources.storage import temporary_stages
from duewatch.sources.tables import write_csv
from duewatch.streaming import ingest as stream_ingest
from duewatch.streaming import monitoring as stream_monitoring
from duewatch.streaming import scoring as stream_scoring

JOB_MODULES = (
    *(etl, preparation, quality, populations, patterns, screening, selection),
    *(
        training,
        model_studies,
        feature_studies,
        scoring,
        evaluation,
        explanation,
        scenarios,
    ),
    *(
        monitoring,
        outcomes,
        records,
        chains,
        review,
        stream_ingest,
        stream_scoring,
        stream_monitoring,
    ),
)
EXIT_GATE_FAILED, EXIT_INPUT_REFUSED = 1, 2


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI argument for a job parameter. Optional ones other than str, int, float or bool are Python-only."""
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        # Enforce quality gates by default, because a scheduler only sees the exit code.
        default = parameter.default or parameter.name == "enforce"
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    elif arg_type in (str, int, float):
        nargs = "+" if get_origin(parameter.annotation) in (tuple, Sequence) else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duewatch", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0], description=job.__doc__
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new folder instead of showing it",
        )
        subparser.add_argument(
            "--csv", action="store_true", help="save as headed CSV instead of Parquet"
        )
        subparser.set_defaults(job=job)
    return parser


def _output_result(result_df: DataFrame, path: str | None, as_csv: bool) -> None:
    if not path:
        result_df.show(40, truncate=False)
    elif as_csv:
        write_csv(result_df, path)
    else:
        result_df.write.parquet(path)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job, master, path, as_csv = (
        options.pop(name) for name in ("job", "master", "save", "csv")
    )
    spark = build_session(master)
    with temporary_stages(spark):
        try:
            _output_result(job(spark, **options), path, as_csv)
        except GateFailed as error:
            error.report.show(100, truncate=False)
            print(error, file=sys.stderr)
            return EXIT_GATE_FAILED
        except InputRefused as error:
            print(error, file=sys.stderr)
            return EXIT_INPUT_REFUSED
    return 0
