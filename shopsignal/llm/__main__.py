"""CLI for the corpus reports: ``python -m shopsignal.llm <report> --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shopsignal.llm import queries
from shopsignal.session import build_session
from shopsignal.storage import write_table

REPORTS = (
    queries.exact_copies,
    queries.near_copies,
    queries.quality_scores,
    queries.languages,
    queries.source_mix,
    queries.fingerprint_matches,
    queries.token_counts,
    queries.personal_data_report,
    queries.token_digests,
    queries.secrets_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shopsignal.llm", description="Reports over a text corpus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="REPORT")
    for report in REPORTS:
        command = subparsers.add_parser(
            report.__name__.replace("_", "-"),
            help=inspect.getdoc(report).replace("%", "%%"),
        )
        command.add_argument(
            "--data", required=True, help="folder that holds the corpus tables"
        )
        command.add_argument("--output", required=True, help="new folder to write to")
        command.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shopsignal {arguments.command}"
    )
    write_table(arguments.report(spark, arguments.data), arguments.output)


if __name__ == "__main__":
    main()
