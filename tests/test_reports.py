"""Test SQL-expressible reports against reference queries on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from cotaste.cli import REPORTS
from cotaste.plans import (
    accuracy_sql,
    ingest_sql,
    neighbors_sql,
    preparation_sql,
    refresh_sql,
    similarity_sql,
)
from cotaste.workspace import materialize
from tests import odd_site
from tests.plain_reports import ReferenceReports
from tests.support import (
    LOW_THRESHOLD_CONFIG,
    assert_same_table,
    configured,
    get_physical_plan,
    run_sql,
)

SQL_BY_REPORT = {
    name: getattr(module, name.upper())
    for module in (
        ingest_sql,
        preparation_sql,
        similarity_sql,
        neighbors_sql,
        accuracy_sql,
        refresh_sql,
    )
    for name in REPORTS
    if hasattr(module, name.upper())
}


def run_reports_concurrently(spark, report_names, data_dir: str) -> dict[str, Future]:
    """Run reports concurrently, since each spends most of its time waiting when inputs are small."""

    def run_report(name: str):
        return materialize(REPORTS[name](spark, data_dir)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.fixture(scope="module")
def plans() -> list[str]:
    return []


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir, plans):
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        return run_reports_concurrently(spark, SQL_BY_REPORT, sample_dir)


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    with configured(spark, LOW_THRESHOLD_CONFIG):
        return run_reports_concurrently(spark, SQL_BY_REPORT, odd_dir)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_reports_concurrently(spark, REPORTS, empty_dir)


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_same_table(
        sample_results[name].result(), run_sql(SQL_BY_REPORT[name], sample_dir)
    )


@pytest.mark.parametrize("name", SQL_BY_REPORT)
def test_report_matches_sql_on_edge_cases_with_hot_keys(odd_results, odd_dir, name):
    assert_same_table(odd_results[name].result(), run_sql(SQL_BY_REPORT[name], odd_dir))


@pytest.fixture(scope="module")
def site() -> ReferenceReports:
    return ReferenceReports(odd_site.make_tables())


@pytest.mark.parametrize(
    "name", [name for name in vars(ReferenceReports) if not name.startswith("_")]
)
def test_report_matches_python_reference_on_edge_cases(odd_results, site, name):
    def sort_rows(rows) -> list:
        return sorted(
            rows, key=lambda row: [v for v in row if isinstance(v, (int, str))]
        )

    actual = sort_rows(
        list(row.values()) for row in odd_results[name].result().to_pylist()
    )
    expected = sort_rows(getattr(site, name)())
    assert len(actual) == len(expected) > 0
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        ]


@pytest.mark.parametrize(
    "step", ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
)
def test_physical_plans_avoid_unscalable_operators(sample_results, plans, step):
    assert len(plans) > len(sample_results)
    assert not [plan for plan in plans if step in plan]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(REPORTS["minhash_signatures"](spark, sample_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(user_id)]" in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(REPORTS["user_top_neighbors"](spark, sample_dir))
    assert "row_number(), 20, Partial" in plan
