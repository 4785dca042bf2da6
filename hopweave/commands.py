"""Build command-line parsers from function signatures and docstrings."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Mapping


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def named(functions: Iterable[Callable]) -> dict[str, Callable]:
    """Return the functions keyed by name, with underscores replaced by hyphens."""
    return {function.__name__.replace("_", "-"): function for function in functions}


def build_command_parser(
    program: str, description: str, commands: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, storing the selected function as `command`.

    Each parameter after `spark` becomes an option, which is required unless the parameter has a default.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in commands.items():
        subparser = subparsers.add_parser(
            name, help=summary(function), description=summary(function)
        )
        subparser.set_defaults(command=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                option_type = int if parameter.annotation is int else str
                subparser.add_argument(
                    option,
                    type=option_type,
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
    return parser
