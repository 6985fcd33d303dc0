"""CLI entry point: ``python -m taktline.llm QUERY --source corpus/ --save result/``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from taktline.llm.queries import QUERIES
from taktline.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and either print its first rows or save the full result."""
    parser = argparse.ArgumentParser(
        "taktline.llm", description="Text corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    result_df = options.query(create_session(), options.source)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
