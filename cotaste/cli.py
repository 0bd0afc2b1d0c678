"""Command-line interface for the three file-based jobs, table reports and streaming jobs."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cotaste.functions.minhash import DEFAULT_BANDING, Banding
from cotaste.operators import evaluation
from cotaste.operators.sets import DEFAULT_THRESHOLD, validate_threshold
from cotaste.plans import (
    accuracy,
    ingest,
    jobs,
    models,
    neighbors,
    preparation,
    refresh,
    similarity,
)
from cotaste.plans.inputs import load_ratings
from cotaste.sources.outputs import Output, Table
from cotaste.sources.tables import read_table_stream
from cotaste.sources.text import MalformedInputError
from cotaste.streaming.predictions import (
    ErrorMonitor,
    ModelRefresh,
    NeighborhoodScoring,
)
from cotaste.streaming.ratings import (
    ChangeUpsert,
    RatingFileIngest,
    RatingLineIngest,
    UserMeans,
)
from cotaste.streaming.similarity import Signatures, SimilarMovies
from cotaste.workspace import scratch_scope

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        preparation,
        similarity,
        neighbors,
        accuracy,
        models,
        refresh,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

# Stream name -> (job class, source table). A table of None means the source is raw text files.
STREAMS = {
    "rating_files": (RatingFileIngest, None),
    "rating_lines": (RatingLineIngest, "rating_lines"),
    "rating_changes": (ChangeUpsert, "rating_changes"),
    "user_means": (UserMeans, "ratings"),
    "signatures": (Signatures, "ratings"),
    "similar_movies": (SimilarMovies, "ratings"),
    "user_cf_scoring": (NeighborhoodScoring, "rating_changes"),
    "error_monitor": (ErrorMonitor, "rating_changes"),
    "als_refresh": (ModelRefresh, "rating_changes"),
}


def _find_similar_movies(spark: SparkSession, args: argparse.Namespace) -> None:
    banding = None if args.exact else Banding(args.bands, args.rows)
    jobs.find_similar_movies(
        spark, args.ratings, args.output, args.strict, args.threshold, banding
    )
    print(Output(spark, f"{args.output}/similar_movies").current_folder())


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    predictions_df = args.job(spark, args.ratings, args.tests, args.output, args.strict)
    for row in evaluation.report(predictions_df).collect():
        print(row.line)
    print(Output(spark, f"{args.output}/predictions").current_folder())


def run_report(
    spark: SparkSession,
    report: Callable[..., DataFrame],
    tables_dir: str,
    output_dir: str,
    n_rows: int,
) -> None:
    """Write a report under ``output_dir``, then print its first ``n_rows`` rows and its path."""
    accepts_output_dir = "output_dir" in inspect.signature(report).parameters
    report_df = report(
        spark, tables_dir, **({"output_dir": output_dir} if accepts_output_dir else {})
    )
    table = Table(spark, f"{output_dir}/reports/{report.__name__}")
    table.replace(report_df).show(n_rows)
    print(table.current_folder())


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    run_report(spark, REPORTS[args.name], args.tables, args.output, args.show)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_cls, table = STREAMS[args.name]
    options = {}
    if "history" in inspect.signature(job_cls).parameters:
        if args.tables is None:
            raise SystemExit(
                f"The stream {args.name} needs --tables, to learn from their ratings"
            )
        options["history"] = load_ratings(spark, args.tables)
    stream_df = (
        read_table_stream(spark, args.folder, table)
        if table
        else spark.readStream.text(args.folder)
    )
    job_cls(spark, args.output, **options).start(
        stream_df, args.every
    ).awaitTermination()


def format_help_entries(entries: dict[str, Callable]) -> str:
    """Format help text listing each entry's name and the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(entry).splitlines()[0] for name, entry in entries.items()
    }
    return "\n".join(
        f"  {name}\n      {summary}" for name, summary in summaries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="cotaste", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler: Callable, epilog: str | None = None
    ):
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    # argparse shows this function's name in its "invalid value" error message.
    def jaccard(text: str) -> float:
        return validate_threshold(float(text))

    def add_file_arguments(
        subparser: argparse.ArgumentParser, with_tests: bool
    ) -> None:
        subparser.add_argument(
            "ratings", help="file, folder or glob of 'user,movie,rating' lines"
        )
        if with_tests:
            subparser.add_argument(
                "tests", help="file, folder or glob of 'user,movie' lines to hold out"
            )
        subparser.add_argument("output", help="folder for the results")
        subparser.add_argument(
            "--strict", action="store_true", help="fail on any malformed line"
        )

    similar_parser = add_command(
        "similar-movies", "find movies with alike audiences", _find_similar_movies
    )
    add_file_arguments(similar_parser, with_tests=False)
    similar_parser.add_argument(
        "--threshold",
        type=jaccard,
        default=DEFAULT_THRESHOLD,
        help="least similarity, up to 1",
    )
    similar_parser.add_argument(
        "--bands", type=int, default=DEFAULT_BANDING.bands, help="MinHash bands"
    )
    similar_parser.add_argument(
        "--rows", type=int, default=DEFAULT_BANDING.rows, help="hashes per band"
    )
    similar_parser.add_argument(
        "--exact", action="store_true", help="miss no pair; don't use MinHash"
    )

    for name, summary, job in (
        (
            "als",
            "predict held-out ratings with a low-rank model",
            jobs.predict_with_als,
        ),
        (
            "user-cf",
            "predict held-out ratings from correlated users",
            jobs.predict_with_user_cf,
        ),
    ):
        predict_parser = add_command(name, summary, _predict)
        predict_parser.set_defaults(job=job)
        add_file_arguments(predict_parser, with_tests=True)

    report_parser = add_command(
        "report",
        "run a report over Parquet tables",
        _report,
        format_help_entries(REPORTS),
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those below"
    )
    report_parser.add_argument(
        "tables", help="folder that holds ratings.parquet and the other tables"
    )
    report_parser.add_argument("output", help="folder for the results")
    report_parser.add_argument(
        "--show", type=int, default=20, help="number of rows to print"
    )

    streams_help = format_help_entries(
        {name: job for name, (job, _) in STREAMS.items()}
    )
    stream_parser = add_command(
        "stream", "keep tables current from arriving files", _stream, streams_help
    )
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="name", help="one of those below"
    )
    stream_parser.add_argument("folder", help="folder in which new files land")
    stream_parser.add_argument(
        "output", help="folder for the tables and the saved progress"
    )
    stream_parser.add_argument(
        "--tables", help="folder with the ratings.parquet to learn from"
    )
    stream_parser.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up and stop"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("cotaste")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (AnalysisException, MalformedInputError) as error:
        print(f"cotaste: {error}", file=sys.stderr)
        return 1
    return 0
