"""Tests for error histograms, evaluation reports and error quantiles."""

import math
from bisect import bisect_left, bisect_right

from cotaste.operators import evaluation
from cotaste.plans import accuracy
from cotaste.sources.outputs import Output
from tests.support import make_df, read_text_lines, tuples


def make_scored_df(spark, errors):
    return make_df(
        spark, [(error, 0.0) for error in errors], "actual double, prediction double"
    )


def test_buckets_are_left_closed_with_nan_in_last_bucket(spark):
    scored_df = make_scored_df(
        spark, [0.0, -1.0, 2.0, 3 - 1e-13, -4.0, 1e300, math.nan, 0.999]
    )
    assert tuples(evaluation.error_histogram(scored_df)) == [
        (0, 2),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 3),
    ]


def test_report_includes_empty_buckets(spark):
    lines = [
        row.line
        for row in evaluation.report(make_scored_df(spark, [1.0, -7.0])).collect()
    ]
    assert lines == [
        ">=0 and < 1: 0",
        ">=1 and < 2: 1",
        ">=2 and < 3: 0",
        ">=3 and < 4: 0",
        ">=4: 1",
        "RMSE: 5.0",
    ]


def test_rmse_is_null_for_empty_input(spark):
    assert tuples(evaluation.rmse(make_scored_df(spark, []))) == [(0, None)]
    assert (
        evaluation.report(make_scored_df(spark, [])).collect()[-1].line == "RMSE: n/a"
    )


def test_each_baseline_report_is_written_in_order(spark, odd_dir, tmp_path):
    rows = tuples(accuracy.baseline_evaluation_report(spark, odd_dir, str(tmp_path)))
    for model in accuracy.MEAN_MODELS:
        lines = read_text_lines(
            Output(spark, f"{tmp_path}/{model}_report").current_folder()
        )
        written_rows = [
            (label, float(value))
            for label, value in (line.split(": ") for line in lines)
        ]
        assert written_rows == [row[2:] for row in rows if row[0] == model]


def test_approx_quantiles_are_observed_errors_within_rank_tolerance(spark, larger_dir):
    residuals_df = accuracy.prediction_errors(spark, larger_dir)
    errors = sorted(row.abs_error for row in residuals_df.collect())
    rows = tuples(accuracy.approx_error_quantiles(spark, larger_dir))
    assert [row[:2] for row in rows] == [
        (pct, len(errors)) for pct in (50, 75, 90, 95, 99)
    ]
    for pct, n, value in rows:
        min_rank = bisect_left(errors, value - 1e-9) + 1
        max_rank = bisect_right(errors, value + 1e-9)
        assert min_rank <= max_rank and min_rank - 2 <= n * pct / 100 <= max_rank + 2
