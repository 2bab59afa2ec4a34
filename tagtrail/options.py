"""Derive command-line options from function signatures."""

from __future__ import annotations

import argparse
import inspect
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, timedelta
from enum import EnumType
from typing import Any, get_args, get_origin

from tagtrail.sources.topics import Topic, open_topic

DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def duration(text: str) -> timedelta:
    """Parse a duration such as ``250ms``, ``90s``, ``30m``, ``1.5h`` or ``7d``."""
    match = re.fullmatch(r"([0-9.]+)([a-z]+)", text)
    if not match or match[2] not in DURATION_UNITS:
        raise argparse.ArgumentTypeError(
            f"expected a number followed by one of {', '.join(DURATION_UNITS)}"
        )
    return timedelta(**{DURATION_UNITS[match[2]]: float(match[1])})


def add_commands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable]
) -> list[argparse.ArgumentParser]:
    """Add a subcommand for each function, with its keyword-only parameters as options and its docstring as help."""
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    commands = []
    for name, function in functions.items():
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--conf",
            type=assignment,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        add_options(command, get_keyword_parameters(function))
        commands.append(command)
    return commands


def add_options(
    command: argparse.ArgumentParser, parameters: Iterable[inspect.Parameter]
) -> None:
    for parameter in parameters:
        settings = _argparse_settings(parameter.annotation)
        if parameter.default is parameter.empty:
            settings["required"] = True
        else:
            settings.update(default=parameter.default, help="default: %(default)s")
        command.add_argument(f"--{parameter.name.replace('_', '-')}", **settings)


def get_keyword_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def values(
    options: argparse.Namespace, parameters: Iterable[inspect.Parameter]
) -> dict[str, Any]:
    return {
        parameter.name: getattr(options, parameter.name) for parameter in parameters
    }


def _argparse_settings(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    if isinstance(annotation, EnumType):
        return {"type": annotation, "choices": list(annotation)}
    if get_origin(annotation) is Sequence:
        return {**_argparse_settings(get_args(annotation)[0]), "nargs": "+"}
    if type(None) in get_args(annotation):
        return _argparse_settings(get_args(annotation)[0])
    converters = {
        Topic: open_topic,
        timedelta: duration,
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
    }
    return {"type": converters.get(annotation, annotation)}
