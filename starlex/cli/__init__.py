"""Command-line interface with one subcommand per job."""

from argparse import ArgumentParser
from collections.abc import Sequence

from starlex.cli import batch, live
from starlex.cli.arguments import Commands
from starlex.sources.text_files import MissingInputError


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a usage error (status 2) if an argument or input is missing."""
    parser = ArgumentParser(
        "starlex", description="Word and rating analytics on Spark."
    )
    commands = Commands(parser)
    batch.add_commands(commands)
    live.add_commands(commands)
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (MissingInputError, FileNotFoundError) as error:
        args.fail(str(error))
