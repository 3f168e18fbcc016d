"""Command-line interface for the corpus tools: ``python -m shelfrank.llm <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shelfrank.llm import queries
from shelfrank.llm.archives import convert_arc
from shelfrank.session import get_spark_session
from shelfrank.workspace import write_table

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Prepare text corpora for training."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")
    report_parser = subparsers.add_parser(
        "report", help="write a report on the documents of a data folder as Parquet"
    )
    report_parser.add_argument("name", choices=sorted(REPORTS))
    report_parser.add_argument("data_dir")
    report_parser.add_argument("output_path")
    convert_parser = subparsers.add_parser(
        "convert", help="convert ARC files to WARC, and count their records by type"
    )
    convert_parser.add_argument("arc_path")
    convert_parser.add_argument("warc_dir")

    args = parser.parse_args(argv)
    spark = get_spark_session()
    if args.command == "report":
        write_table(REPORTS[args.name](spark, args.data_dir), args.output_path).show()
    else:
        convert_arc(spark, args.arc_path, args.warc_dir).groupBy(
            "record_type", "problem"
        ).count().show()


if __name__ == "__main__":
    main()
