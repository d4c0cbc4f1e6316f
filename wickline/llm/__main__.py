"""Apply one corpus operator to a folder of tables: `python -m wickline.llm NAME INPUT OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wickline.llm import queries
from wickline.session import get_or_create_session
from wickline.stores.export import publish

COMMANDS = (
    queries.main_text,
    queries.url_verdicts,
    queries.language_id,
    queries.line_quality,
    queries.toxicity_scores,
    queries.likelihood_scores,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.personal_data_spans,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and publish the command's result as Parquet, creating a session if none is given."""
    parser = argparse.ArgumentParser(prog="wickline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in COMMANDS:
        description = inspect.getdoc(query)
        command = subparsers.add_parser(
            query.__name__, help=description.partition("\n")[0], description=description
        )
        command.add_argument(
            "data_dir", metavar="INPUT", help="folder with the corpus tables"
        )
        command.add_argument("save_to", metavar="OUTPUT", help="folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    publish(args.query(spark or get_or_create_session(), args.data_dir), args.save_to)


if __name__ == "__main__":
    main()
