"""Run one corpus report over a folder that holds documents.parquet and labels.parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cotaste.cli import format_help_entries, run_report
from cotaste.llm import reports
from cotaste.workspace import scratch_scope

REPORTS = {
    name: function
    for name, function in inspect.getmembers(reports, inspect.isfunction)
    if function.__module__ == reports.__name__
    and "spark" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(
        prog="cotaste.llm",
        description=__doc__,
        epilog=format_help_entries(REPORTS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those below"
    )
    parser.add_argument("tables", help="folder that holds the tables")
    parser.add_argument("output", help="folder for the results")
    parser.add_argument("--show", type=int, default=20, help="number of rows to print")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("cotaste")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    with scratch_scope(spark):
        run_report(spark, REPORTS[args.name], args.tables, args.output, args.show)


if __name__ == "__main__":
    main()
