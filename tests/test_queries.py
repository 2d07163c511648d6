"""Compare each query that has a SQL reference against that SQL on typical, messy and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import lru_cache
from pathlib import Path

import pytest

from shoptrail.queries.catalog import (
    discover_queries,
    build_sql_statement,
    statement_files,
)
from tests.builders import collect_rows
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()

# Queries with free-text or run timestamp columns, mapped to their SQL reference and the columns it omits.
PARTIAL_SQL_REFERENCES = {
    "mart_conversion_comparisons": (
        "conversion_estimates",
        ["interpretation_scope", "confidence_interval_caveat"],
    ),
    "dq_results": ("check_results", ["tested_at", "expectation"]),
}

SQL_REFERENCES = {
    name: (name, []) for name in QUERIES if name in statement_files()
} | PARTIAL_SQL_REFERENCES

# Names of the data directory and SparkSession fixtures for each dataset.
DATASETS = {
    "shop": ("shop_dir", "spark"),
    "messy": ("messy_dir", "spark"),
    "skewed": ("messy_dir", "skewed_spark"),
    "empty": ("empty_dir", "spark"),
}

# Expected ordering of each sorted query, as (sort column, descending).
SORT_ORDERS = {
    "channel_performance": ("revenue_usd", True),
    "device_performance": ("sessions", True),
    "customer_segments": ("observed_revenue_usd", True),
    "profile_event_taxonomy": ("event_count", True),
    "profile_parameters": ("parameter_occurrences", True),
    "profile_daily_funnel": ("event_date", False),
}


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases' queries in a thread pool, since a single small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    fixtures = {
        name: request.getfixturevalue(name)
        for case in cases
        for name in DATASETS[case["dataset"]]
    }

    def run_query(name, dataset):
        data_dir, spark = map(fixtures.get, DATASETS[dataset])
        return QUERIES[name](spark, data_dir).toArrow()

    executor = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): executor.submit(run_query, **case)
        for case in cases
    }
    executor.shutdown(cancel_futures=True)


@lru_cache(maxsize=1)
def stated_rows(name, folder):
    return run_sql(build_sql_statement(name), folder)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_query_equals_its_sql(request, results, name, dataset):
    reference_name, excluded_columns = SQL_REFERENCES[name]
    expected = stated_rows(
        reference_name, request.getfixturevalue(DATASETS[dataset][0])
    )
    assert expected.num_rows or dataset == "empty", "the comparison would prove nothing"
    actual = results[name, dataset].result()
    assert_same_rows(actual.drop_columns(excluded_columns), expected)
    if name in SORT_ORDERS:
        sort_column, descending = SORT_ORDERS[name]
        assert collect_rows(actual, sort_column) == sorted(
            collect_rows(actual, sort_column), reverse=descending
        )


def test_all_queries_are_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []
