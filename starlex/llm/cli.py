"""Command-line interface for the training-data operators, with one subcommand per operator."""

from argparse import ArgumentParser
from collections.abc import Sequence

from starlex.llm import queries
from starlex.session import build_session
from starlex.sinks.output import VersionedOutput

COMMANDS = {
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "rules": queries.rule_verdicts,
    "exact-copies": queries.exact_copies,
    "near-copies": queries.near_copies,
    "recurring-lines": queries.texts_without_recurring_lines,
    "personal-data": queries.personal_data_spans,
    "token-counts": queries.token_counts,
    "sentence-pieces": queries.sentence_pieces,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run an operator, write its full result as a Parquet table, and print the output path."""
    parser = ArgumentParser(
        "starlex.llm", description="Prepare training data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet"
        )
        subparser.add_argument("output")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    output = VersionedOutput(spark, args.output)
    output.write_table(args.query(spark, args.data_dir))
    print(output.path())
