"""Command-line interface. Each entry point becomes a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.commands import COMMANDS
from tillbook.entry_points import ENTRY_POINTS
from tillbook.session import build_session

Commands = Mapping[str, Callable[..., DataFrame]]
SALES_COMMANDS = {**COMMANDS, **ENTRY_POINTS}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: _parse_timestamp}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    arg_type = (get_args(annotation) or [annotation])[0]
    options = {
        "type": _ARGUMENT_PARSERS.get(arg_type, arg_type),
        "nargs": "+" if get_origin(annotation) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def _add_command(subparsers, name: str, function: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        _add_parameter(parser, parameter)
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="preview this many rows (default: 20)",
    )
    output.add_argument(
        "--json", action="store_true", help="print every row as a line of JSON"
    )
    output.add_argument(
        "--save", metavar="PATH", help="write every row as Parquet to a new folder"
    )


def build_parser(offered: Commands = SALES_COMMANDS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``offered``."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Unify and analyse restaurant sales on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in offered.items():
        _add_command(subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None, offered: Commands = SALES_COMMANDS) -> int:
    """Run one command and return the exit status."""
    args = vars(build_parser(offered).parse_args(argv))
    function, preview_rows, as_json, output_path = (
        args.pop(name) for name in ("function", "show", "json", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        result_df = function(SparkSession.getActiveSession() or build_session(), **args)
    except (ValueError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    elif as_json:
        for (line,) in result_df.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(line)
    else:
        result_df.show(preview_rows, truncate=False)
    return 0
