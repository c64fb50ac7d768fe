"""CLI with one subcommand per function in `commands`: `python -m athlytics COMMAND --option value ...`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from athlytics import commands
from athlytics.catalog import public_functions
from athlytics.scratch import release_scratch
from athlytics.session import build_session


def main(argv: Sequence[str] | None = None, jobs: ModuleType = commands) -> None:
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    num_rows = options.pop("rows", None)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = command(spark, **options)
        if isinstance(result, str):
            print(result)
        elif output_path:
            result.write.parquet(output_path)
        elif result is not None:
            result.show(num_rows, truncate=40)
    except commands.UsageError as error:
        parser.error(str(error))
    finally:
        release_scratch(spark)


def build_parser(jobs: ModuleType = commands) -> ArgumentParser:
    parser = ArgumentParser(
        prog=jobs.__package__, description=jobs.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in public_functions(jobs).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: ArgumentParser, command: Callable) -> None:
    hints = get_type_hints(command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        hint = hints[parameter.name]
        arg_type = (get_args(hint) or (hint,))[0]
        converter = datetime.fromisoformat if arg_type is datetime else arg_type
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=converter, required=True)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=converter, default=parameter.default, help=help_text
            )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to show without --output (default: 20)",
        )
