"""Command-line interface with one subcommand per job or query and one option per parameter."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from partpulse.commands import JOBS, QUERIES
from partpulse.periods import Span
from partpulse.session import build_session

COMMANDS = JOBS | QUERIES
MAX_DISPLAY_ROWS = 20
MAX_DISPLAY_CHARS = 40


def span(text: str) -> Span:
    """Parse ``FIRST..LAST``, or a single ordinal."""
    first, _, last = text.partition("..")
    return Span(int(first), int(last or first))


def date(text: str) -> dt.date:
    """Parse ``YYYY-MM-DD``."""
    return dt.date.fromisoformat(text)


_FORMATS = {
    Span: {"type": span, "metavar": "FIRST..LAST"},
    dt.date: {"type": date, "metavar": "YYYY-MM-DD"},
}
_HELP = {
    "source": "folder of the input tables, or catalog:NAMESPACE",
    "output": "folder of the tables that the job maintains",
    "poll_seconds": "keep running, and look for new files this often",
}


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="partpulse", description="Part-demand analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in commands.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    """Run a subcommand. Save a returned DataFrame if ``--save`` is given, otherwise show its first rows."""
    options = vars(build_parser(commands).parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("partpulse").setLevel(logging.INFO)
    result = function(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, MAX_DISPLAY_CHARS)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    signature = inspect.signature(function, eval_str=True)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_option_settings(parameter)
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all returned rows to this new Parquet folder",
        )


def _option_settings(parameter: inspect.Parameter) -> dict[str, object]:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    is_list = get_origin(parameter.annotation) is Sequence
    settings = {
        "type": arg_type,
        "nargs": "+" if is_list else None,
        "help": _HELP.get(parameter.name),
    }
    if parameter.default is parameter.empty:
        settings["required"] = True
    elif parameter.default is not None:
        display_default = (
            " ".join(map(str, parameter.default)) if is_list else parameter.default
        )
        settings |= {
            "default": parameter.default,
            "help": f"default: {display_default}",
        }
    return settings | _FORMATS.get(arg_type, {})
