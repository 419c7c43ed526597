"""Subcommand registration and shared argument parsing."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from starlex.sources.collections import Collection

_COLLECTIONS = ("reviews", "products", "changes")
_COLLECTION_HELP = "a Parquet path, or format=NAME[,path=PATH][,OPTION=VALUE...]"


def collection(text: str) -> Collection:
    """Parse a collection argument."""
    if not text.startswith("format="):
        return Collection(text)
    options = dict(setting.split("=", 1) for setting in text.split(","))
    return Collection(options.pop("path", None), options.pop("format"), options)


class Commands:
    """Subcommand registry for a parser. Each handler's docstring is used as its help text."""

    def __init__(self, parser: ArgumentParser):
        self._subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        self, name: str, handler: Callable[[Namespace], None], *positionals: str
    ) -> ArgumentParser:
        command = self._subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, fail=command.error)
        for positional in positionals:
            if positional in _COLLECTIONS:
                command.add_argument(positional, type=collection, help=_COLLECTION_HELP)
            else:
                command.add_argument(positional)
        return command
