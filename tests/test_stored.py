"""Tests for jobs that run on an existing warehouse. Each test gets its own copy of a shared build."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from shoptrail.cli import main
from shoptrail.operators import changes, dashboard
from shoptrail.operators.quality import QualityGateError
from shoptrail.operators.skew import get_max_rows_per_task
from shoptrail.plans import build, publish, stored
from shoptrail.plans.report import get_report_warehouse
from shoptrail.queries import publishing, quality
from shoptrail.queries import warehouse as warehouse_queries
from shoptrail.queries.catalog import expand_sql_references
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import PRODUCTION_LAYOUTS, MissingTableError, Warehouse
from tests.builders import (
    DAY,
    collect_by_key,
    list_data_files,
    with_delivery_time,
    event,
    make_df,
    purchase,
    collect_rows,
    write_inputs,
)
from tests.compare import run_sql
from tests.releasable_shop import RELEASABLE_EVENTS


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    many_params_event = event(session=None, params={f"key_{i}": i for i in range(600)})
    late_events = [with_delivery_time(purchase("T9", -1.0), DAY)]
    return write_inputs(
        tmp_path_factory.mktemp("stored"),
        web_events=[*RELEASABLE_EVENTS, many_params_event],
        late_events=late_events,
    )


@pytest.fixture(scope="module")
def built(spark, data_dir):
    base_warehouse = Warehouse(
        spark, location=f"{data_dir}/tables", layouts=PRODUCTION_LAYOUTS
    )
    warehouse_queries.build_warehouse(spark, data_dir, warehouse=base_warehouse)
    return base_warehouse


@pytest.fixture
def warehouse(spark, built, data_dir, tmp_path):
    return Warehouse(
        spark, location=str(shutil.copytree(f"{data_dir}/tables", tmp_path / "tables"))
    )


def test_build_persists_complete_profiles_and_analysis_results(built):
    reports = get_report_warehouse(built)
    assert (
        sum(
            name.startswith("key_")
            for name in collect_rows(
                reports.read("profile_parameters"), "parameter_name"
            )
        )
        == 600
    )
    assert all(map(reports.exists, build.ANALYSIS_RESULTS))


def test_query_command_prints_all_rows(spark, data_dir, capsys):
    assert main(["query", "profile_parameters", "--data", data_dir]) == 0
    assert capsys.readouterr().out.count("key_") == 600


def test_audit_checks_stored_tables_and_blocks_release_on_failure(
    spark, warehouse, data_dir, tmp_path
):
    orders_df = materialize(warehouse.read("fct_orders"))
    warehouse.replace("fct_orders", orders_df.union(orders_df))
    audit_results = collect_by_key(
        quality.dq_results(spark, data_dir, warehouse=warehouse),
        "check_name",
        "failure_count",
        "status",
    )
    assert audit_results["order_primary_key_unique"] == (2, "FAIL")
    with pytest.raises(QualityGateError, match="order_primary_key_unique"):
        publish.publish(warehouse, str(tmp_path / "releases"))

    warehouse.withdraw("fct_sessions")
    with pytest.raises(MissingTableError, match="no complete fct_sessions"):
        quality.dq_results(spark, data_dir, warehouse=warehouse)


def test_recomputes_marts_and_analyses_from_stored_facts_without_raw_events(
    warehouse, tmp_path, capsys
):
    updated_sessions_df = materialize(
        warehouse.read("fct_sessions").withColumn(
            "acquisition_channel", lit("Regrouped")
        )
    )
    warehouse.replace("fct_sessions", updated_sessions_df)
    unchanged_files = list_data_files(warehouse.path("fct_sessions")) | list_data_files(
        warehouse.path("mart_daily_performance")
    )
    results = stored.run_from_warehouse(
        warehouse, ["customer_segments", "mart_customer_summary", "fct_orders"]
    )
    assert (
        collect_rows(results["fct_orders"], "acquisition_channel") == ["Regrouped"] * 2
    )
    assert collect_rows(results["customer_segments"], "transactions") == [2]
    assert warehouse.is_partitioned("fct_orders") and unchanged_files < list_data_files(
        warehouse.location
    )
    assert warehouse.read(build.AUDIT_TABLE).isEmpty()

    assert (
        main(
            [
                "query",
                "channel_performance",
                "--data",
                str(tmp_path),
                "--location",
                warehouse.location,
            ]
        )
        == 0
    )
    assert "Regrouped" in capsys.readouterr().out


def test_unknown_results_and_missing_inputs_are_named_in_errors(warehouse):
    with pytest.raises(ValueError, match="stg_events cannot be run"):
        stored.run_from_warehouse(warehouse, ["stg_events"])
    warehouse.withdraw("mart_product_performance")
    with pytest.raises(MissingTableError, match="mart_product_performance"):
        stored.run_from_warehouse(warehouse, ["top_products"])


def test_quality_gate_publishes_all_extracts_of_passing_build(
    spark, data_dir, tmp_path
):
    audits_df = publishing.publish_gate(spark, data_dir, destination=str(tmp_path))
    assert set(collect_rows(audits_df, "build_name", "gate_passed")) == {
        ("export", True),
        ("with_late", False),
    }
    release_path = publish.get_current_release_path(spark, str(tmp_path))
    assert len(publish.EXTRACTS) == 16 and all(
        list_data_files(Path(release_path, name)) for name in publish.EXTRACTS
    )
    assert set(
        collect_rows(publish.read_published_series(spark, release_path), "sheet")
    ) == {chart.sheet for chart in dashboard.CHARTS}


def test_compare_builds_counts_changes_from_late_events(spark, messy_dir):
    summary = {
        name: counts
        for name, *counts in collect_rows(
            warehouse_queries.compare_builds(spark, messy_dir)
        )
    }
    sql_aliases = {
        "mart_conversion_comparisons": "conversion_estimates",
        build.AUDIT_TABLE: "check_results",
    }
    for name in build.WAREHOUSE_TABLES:
        old, new = (
            run_sql(
                expand_sql_references(f"FROM ${sql_aliases.get(name, name)}{suffix}"),
                messy_dir,
            )
            for suffix in ("", "_with_late")
        )
        assert summary.pop(name) == compute_expected_diff_counts(
            old.to_pylist(), new.to_pylist(), stored.PRIMARY_KEYS.get(name)
        ), name
    assert not summary


def compute_expected_diff_counts(old_rows, new_rows, key_cols):
    unmatched_by_key, matched_pairs = {}, []
    for row in old_rows:
        unmatched_by_key.setdefault(
            tuple(map(row.get, row if key_cols is None else key_cols)), []
        ).append(row)
    for row in new_rows:
        if candidates := unmatched_by_key.get(
            tuple(map(row.get, row if key_cols is None else key_cols))
        ):
            matched_pairs.append(zip(row.values(), candidates.pop().values()))
    unchanged = sum(
        all(
            a == (pytest.approx(b, abs=1e-6) if isinstance(b, float) else b)
            for a, b in pair
        )
        for pair in matched_pairs
    )
    return [
        len(old_rows),
        len(new_rows),
        len(old_rows) - len(matched_pairs),
        len(new_rows) - len(matched_pairs),
        len(matched_pairs) - unchanged,
        unchanged,
    ]


def test_diff_reports_full_old_and_new_rows(spark):
    def collect_diff(diff_df):
        return sorted(
            (kind, row_count, *(row_json and json.loads(row_json) for row_json in rows))
            for kind, row_count, *rows in collect_rows(diff_df)
        )

    old_df = make_df(
        spark, "id STRING, usd DOUBLE", [(None, 1.0), ("gone", 1.0), ("nulled", 1.0)]
    )
    new_df = make_df(
        spark, "id STRING, usd DOUBLE", [(None, 1.0000001), ("nulled", None)]
    )
    assert collect_diff(changes.diff_keyed_rows(old_df, new_df, ["id"])) == [
        ("changed", 1, {"id": "nulled", "usd": 1}, {"id": "nulled"}),
        ("removed", 1, {"id": "gone", "usd": 1}, None),
    ]
    with_duplicates_df = old_df.union(old_df.filter("id IS NULL")).union(
        old_df.filter("id IS NULL")
    )
    assert collect_diff(changes.diff_unkeyed_rows(old_df, with_duplicates_df)) == [
        ("added", 2, None, {"usd": 1})
    ]


def test_unkeyed_diff_bounds_rows_per_task(skewed_spark):
    diff_df = changes.diff_unkeyed_rows(
        skewed_spark.range(0, 600, 1, 1), skewed_spark.range(500, 1200, 1, 1)
    )
    assert collect_by_key(
        diff_df.groupBy("change_kind").count(), "change_kind", "count"
    ) == {"removed": 500, "added": 600}
    task_counts_df = (
        diff_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(collect_rows(task_counts_df, "count")) <= 2 * get_max_rows_per_task(
        skewed_spark
    )


@pytest.mark.parametrize("together", [(), ["user"]])
def test_unkeyed_diff_matches_colocated_rows_only_if_all_columns_are_equal(
    spark, together
):
    schema = "user STRING, page STRING, referrer STRING, usd DOUBLE"
    common_rows = [(None, None, None, None), ("u", "a", "b", float("nan"))]
    old_df = make_df(
        spark, schema, [*common_rows, ("u", "a", None, 1.0), ("u", "z", "z", 0.0)]
    )
    new_df = make_df(
        spark, schema, [*common_rows, ("u", None, "a", 1.0), ("u", "z", "z", -0.0)]
    )
    assert sorted(
        collect_rows(changes.diff_unkeyed_rows(old_df, new_df, together))
    ) == [
        ("added", 1, None, '{"user":"u","referrer":"a","usd":1.0}'),
        ("removed", 1, '{"user":"u","page":"a","usd":1.0}', None),
    ]
