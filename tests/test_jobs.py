"""Tests for the text readers and writers, the three file-based jobs and the CLI."""

import gzip
import random
from collections import defaultdict
from statistics import fmean, median

import pyarrow.parquet as pq
import pytest

from cotaste import cli
from cotaste.plans import ingest, jobs
from cotaste.sources import sinks, text
from cotaste.sources.outputs import Output, Table
from cotaste.sources.tables import read_table
from cotaste.streaming.ratings import RatingFileIngest
from tests import brute_force
from tests.support import (
    RATING_SCHEMA,
    assert_close,
    configured,
    make_df,
    keyed,
    read_text_lines,
    tuples,
)


def write_files(folder, table: str, data_dir: str) -> str:
    """Write a line table as text files whose names sort in ``line_id`` order."""
    lines_by_file = defaultdict(list)
    for row in (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by("line_id").to_pylist()
    ):
        lines_by_file[row["file_name"]].append(row["line"] + "\n")
    (folder / table).mkdir()
    for index, (name, lines) in enumerate(lines_by_file.items()):
        (folder / table / f"{index} {name}").write_text(
            "".join(lines), encoding="utf-8"
        )
    return str(folder / table)


def read_output_lines(spark, folder, name: str) -> list[str]:
    return read_text_lines(Output(spark, f"{folder}/{name}").current_folder())


def parse_scores(lines: list[str]) -> list[tuple]:
    return [
        (int(a), int(b), float(score))
        for a, b, score in (line.split(", ") for line in lines)
    ]


def test_lines_are_numbered_consecutively_across_splits_and_files(spark, tmp_path):
    lines = [f"line {index} " + "x" * (index % 50) for index in range(900)]
    (tmp_path / "a.csv").write_text("\r\n".join(lines[:600]))
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines[600:]).encode()))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = text.number_lines(text.read_lines(spark, str(tmp_path)))
    assert tuples(numbered_df.drop("file_name")) == list(enumerate(lines, 1))


def test_ingest_drops_repeated_headers_and_quarantines_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "a.csv").write_text(
        "u,m,r\n1,10,4.0,99\nu,m,r\n +02 ,\t10,35e-1\n7.5,1,1\n1,1\n"
    )
    (tmp_path / "b.csv").write_text("3,10,1.0\nu,m,r\n4,10,4.0f\n5,10,.5\n3,10,1.0\n")
    lines_df = text.read_lines(spark, f"{tmp_path}/*.csv")
    quarantine = Table(spark, f"{tmp_path}/bad")
    unnumbered_df = text.ingest_lines(lines_df, text.RATING_FIELDS, quarantine)
    assert [row[2:] for row in tuples(unnumbered_df)] == [
        (1, 10, 4.0),
        (2, 10, 3.5),
        (5, 10, 0.5),
    ]
    lines_df = text.number_lines(lines_df)
    accepted_df = text.ingest_lines(lines_df, text.RATING_FIELDS, quarantine).drop(
        "file_name"
    )
    assert tuples(accepted_df) == [(2, 1, 10, 4.0), (4, 2, 10, 3.5), (10, 5, 10, 0.5)]
    assert tuples(quarantine.read().drop("file_name")) == [
        (5, "7.5,1,1", "bad_id"),
        (6, "1,1", "short"),
        (8, "u,m,r", "bad_id"),
        (9, "4,10,4.0f", "bad_rating"),
    ]
    with pytest.raises(text.MalformedInputError, match="4 malformed"):
        text.ingest_lines(lines_df, text.RATING_FIELDS, quarantine, strict=True)


def test_validation_counts_match_quarantined_lines(spark, odd_dir, tmp_path):
    counts = ingest.validate_input_files(spark, odd_dir, str(tmp_path)).collect()
    rejected_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert rejected_df.columns == ["source", "file_name", "line_id", "line", "reason"]
    assert rejected_df.dropna().count() == sum(
        r.n_short + r.n_bad_id + r.n_bad_rating for r in counts
    )


def test_write_sorted_preserves_numeric_order_and_precision_across_files(
    spark, tmp_path, tight_limits
):
    rng = random.Random(2)
    rows = [
        (u, m, rng.random() * 10.0**m) for u in range(-5, 30) for m in (100, 2, 10, -20)
    ]
    ratings_df = make_df(spark, rows, RATING_SCHEMA)
    folder = sinks.write_sorted(ratings_df, text.PAIR_FIELDS, "rating", str(tmp_path))
    assert len(list(tmp_path.glob("*/part-*"))) > 1
    assert parse_scores(read_text_lines(folder)) == sorted(rows)


def parse_accepted_rows(
    spark, data_dir: str, table: str, fields, folder
) -> list[tuple]:
    """Parse a line table and return the accepted rows in line order."""
    lines_df = read_table(spark, data_dir, table)
    accepted_df = text.ingest_lines(
        lines_df, fields, Table(spark, f"{folder}/set_aside")
    )
    return [row[2:] for row in tuples(accepted_df)]


def test_similarity_job_writes_sorted_pairs_without_false_positives(
    spark, odd_dir, tmp_path
):
    ratings_path = write_files(tmp_path, "rating_lines", odd_dir)
    audiences = defaultdict(set)
    for user, movie in parse_accepted_rows(
        spark, odd_dir, "rating_lines", text.PAIR_FIELDS, tmp_path
    ):
        audiences[movie].add(user)
    expected = sorted(
        (*pair, stats[2])
        for pair, stats in brute_force.similar_pairs(audiences).items()
    )
    assert (
        tuples(
            jobs.find_similar_movies(spark, ratings_path, str(tmp_path), banding=None)
        )
        == expected
    )

    actual = tuples(jobs.find_similar_movies(spark, ratings_path, str(tmp_path)))
    assert {pair for pair in expected if pair[2] == 1} < set(actual) <= set(expected)
    assert parse_scores(read_output_lines(spark, tmp_path, "similar_movies")) == actual


def test_user_cf_job_matches_brute_force(spark, odd_dir, tmp_path):
    rows = parse_accepted_rows(
        spark, odd_dir, "rating_lines", text.RATING_FIELDS, tmp_path
    )
    ratings = {(user, movie): rating for user, movie, rating in rows}
    holdout = ratings.keys() & parse_accepted_rows(
        spark, odd_dir, "test_lines", text.PAIR_FIELDS, tmp_path
    )
    train = [(*pair, rating) for pair, rating in ratings.items() if pair not in holdout]
    expected = brute_force.predictions(train, holdout)

    paths = [
        write_files(tmp_path, name, odd_dir) for name in ("rating_lines", "test_lines")
    ]
    scored_df = jobs.predict_with_user_cf(spark, *paths, str(tmp_path))
    assert_close(
        keyed(scored_df, 2),
        {pair: (ratings[pair], p) for pair, (_, p) in expected.items()},
    )
    written_rows = parse_scores(read_output_lines(spark, tmp_path, "predictions"))
    assert written_rows == tuples(scored_df.drop("actual"))
    counts = [
        int(line.split(": ")[1])
        for line in read_output_lines(spark, tmp_path, "report")[:5]
    ]
    assert sum(counts) == len(expected)


def test_als_job_outperforms_mean_baseline(spark, sample_dir, tmp_path):
    paths = [
        write_files(tmp_path, name, sample_dir)
        for name in ("rating_lines", "test_lines")
    ]
    rows = tuples(jobs.predict_with_als(spark, *paths, str(tmp_path)))
    written_rows = parse_scores(read_output_lines(spark, tmp_path, "predictions"))
    assert written_rows == [
        (user, movie, prediction) for user, movie, _, prediction in rows
    ]
    mean = fmean(actual for *_, actual, _ in rows)
    assert median(abs(a - p) for *_, a, p in rows) < median(
        abs(a - mean) for *_, a, _ in rows
    )


def test_rerun_replaces_output_and_strict_failure_preserves_it(spark, tmp_path, capsys):
    ratings_path = tmp_path / "ratings.csv"
    output_dir = f"{tmp_path}/out"
    command = ["similar-movies", str(ratings_path), output_dir, "--exact"]
    ratings_path.write_text("user,movie\n1,10\n1,2\n")
    assert cli.main(command) == 0
    assert read_text_lines(capsys.readouterr().out.strip()) == ["2, 10, 1.0"]

    ratings_path.write_text("user,movie\n1,3\n1,4\n2,4\nmade up nonsense\n")
    assert cli.main([*command, "--strict"]) == 1
    assert "1 malformed" in capsys.readouterr().err
    assert read_output_lines(spark, output_dir, "similar_movies") == ["2, 10, 1.0"]
    assert cli.main(command) == 0
    assert read_output_lines(spark, output_dir, "similar_movies") == ["3, 4, 0.5"]


def test_invalid_arguments_report_error_and_write_no_output(spark, tmp_path, capsys):
    command = ["similar-movies", f"{tmp_path}/missing", f"{tmp_path}/out"]
    assert cli.main(command) == 1
    assert "does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main([*command, "--threshold", "7"])
    assert not list(tmp_path.iterdir())


def test_prediction_command_prints_report(spark, tmp_path, capsys):
    (tmp_path / "r.csv").write_text("user,movie,rating\n1,1,4\n1,2,2.5\n")
    (tmp_path / "t.csv").write_text("user,movie\n1,2\n")
    assert (
        cli.main(
            ["user-cf", f"{tmp_path}/r.csv", f"{tmp_path}/t.csv", f"{tmp_path}/out"]
        )
        == 0
    )
    *report, folder = capsys.readouterr().out.splitlines()
    assert (report[1], report[5]) == (">=1 and < 2: 1", "RMSE: 1.5")
    assert read_text_lines(folder) == ["1, 2, 4.0"]


def test_cli_runs_reports_and_streams(spark, odd_dir, tmp_path):
    assert cli.main(["report", "holdout_train", odd_dir, str(tmp_path)]) == 0
    report_df = Table(spark, f"{tmp_path}/reports/holdout_train").read()
    train_df = Table(spark, f"{tmp_path}/train").read()
    assert tuples(report_df) == tuples(train_df) != []

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("user,movie,rating\n1,2,3\n")
    assert (
        cli.main(["stream", "rating_files", f"{tmp_path}/in", f"{tmp_path}/out"]) == 0
    )
    ingested_df = RatingFileIngest(spark, f"{tmp_path}/out").result()
    assert tuples(ingested_df.drop("line_id")) == [(1, 2, 3.0)]
