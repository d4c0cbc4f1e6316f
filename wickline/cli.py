"""Run any analysis, batch job or streaming job: `python -m wickline NAME INPUT [OUTPUT] [options]`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wickline import jobs, plans, streaming
from wickline.session import get_or_create_session
from wickline.stores.export import publish
from wickline.stores.table import Table


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `plans`, `jobs` and `streaming`, keyed by name."""
    members = {
        name: getattr(package, name)
        for package in (plans, jobs, streaming)
        for name in package.__all__
    }
    return {
        name: member for name, member in members.items() if inspect.isfunction(member)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per function, with options from its keyword-only parameters or their dataclass fields."""
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    folders_parser = subparsers.add_parser(
        "folders", help="List the live and the obsolete folders of a stored table."
    )
    folders_parser.add_argument(
        "table", metavar="TABLE", help="path of the table, such as OUTPUT/ticks"
    )
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        parameters = inspect.signature(function).parameters
        hints = get_type_hints(function)
        subparser.add_argument(
            "data_dir", metavar="INPUT", help="folder with the landed tables"
        )
        if "output_dir" in parameters:
            subparser.add_argument(
                "output_dir", metavar="OUTPUT", help="folder for the job's tables"
            )
        else:
            subparser.add_argument(
                "save_to",
                metavar="OUTPUT",
                nargs="?",
                help="folder for the result; else it is shown",
            )
            subparser.add_argument(
                "--format",
                dest="file_format",
                choices=("parquet", "csv", "json"),
                default="parquet",
            )
        for parameter in parameters.values():
            if parameter.name == "feed":
                _add_feed_options(subparser)
            elif dataclasses.is_dataclass(parameter.default):
                group = subparser.add_argument_group(
                    parameter.name, inspect.getdoc(parameter.default)
                )
                for field, hint in get_type_hints(type(parameter.default)).items():
                    _add_option(group, field, hint, getattr(parameter.default, field))
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    subparser, parameter.name, hints[parameter.name], parameter.default
                )
    return parser


def parse_args(argv: Sequence[str] | None) -> dict[str, Any]:
    """Parse `argv` into a dict containing the `command` name and its function's arguments."""
    options = vars(build_parser().parse_args(argv))
    function = discover_commands().get(options["command"])
    for name, parameter in (
        inspect.signature(function).parameters.items() if function else ()
    ):
        if name == "feed":
            trigger_interval, min_batches, batch_bytes = map(
                options.pop, ("every", "replay", "batch_bytes")
            )
            options[name] = (
                streaming.Replay(min_batches, batch_bytes)
                if min_batches
                else streaming.Live(trigger_interval, batch_bytes)
            )
        elif dataclasses.is_dataclass(parameter.default):
            options[name] = type(parameter.default)(
                **{field: options.pop(field) for field in vars(parameter.default)}
            )
    return options


def _add_option(
    parser: argparse._ActionsContainer, name: str, hint: Any, default: Any
) -> None:
    required = default is inspect.Parameter.empty
    display_default = (
        ", ".join(map(str, default)) or "none"
        if isinstance(default, tuple)
        else default
    )
    help_text = "required" if required else f"default: {display_default}"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        required=required,
        help=help_text,
        **_argparse_kwargs(hint),
    )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '1 hour'"
    )
    group.add_argument(
        "--replay",
        type=int,
        metavar="BATCHES",
        help="catch up on an archive in at least so many batches; without this or --every, new files are handled once",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="input bytes per micro-batch; default: 16 MiB per core",
    )


def _argparse_kwargs(hint: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type hint."""
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if get_origin(hint) is Sequence:
        return {"nargs": "+", **_argparse_kwargs(get_args(hint)[0])}
    if get_origin(hint) is UnionType:
        return _argparse_kwargs(get_args(hint)[0])
    return {"type": datetime.fromisoformat if hint is datetime else hint}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, getting or creating a SparkSession if none is provided."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    spark = spark or get_or_create_session()
    command = options.pop("command")
    if command == "folders":
        _print_folders(Table(spark, options["table"], schema={}))
        return
    output_path = options.pop("save_to", None)
    file_format = options.pop("file_format", None)
    result = discover_commands()[command](spark, **options)
    if output_path:
        publish(result, output_path, file_format)
    elif "output_dir" not in options:
        result.show(truncate=False)


def _print_folders(table: Table) -> None:
    for state, folders in (
        ("live", table.live_folders()),
        ("obsolete", table.obsolete_folders()),
    ):
        for folder in folders:
            print(state, folder)
