"""End-to-end tests that run the jobs through the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.cli import main
from shoptrail.plans import build, publish
from shoptrail.queries.catalog import build_sql_statement, statement_files
from shoptrail.sources.inputs import input_path
from shoptrail.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    list_data_files,
    with_delivery_time,
    event,
    purchase,
    collect_rows,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import stopping_at


def run(*args, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([*args, *flags])


def test_build_publish_verify_and_failed_rebuild_blocks_publish(
    spark, messy_dir, tmp_path, caplog, capsys
):
    warehouse_options = {"namespace": "shop", "location": tmp_path / "tables"}
    destination = tmp_path / "releases"
    assert (
        run(
            "build",
            "--partitioned",
            events=input_path(messy_dir, "web_events"),
            **warehouse_options,
        )
        == 0
    )
    assert "profile_coverage" in caplog.text and "weekly_trend" in caplog.text
    for name in set(build.WAREHOUSE_TABLES) & set(statement_files()):
        expected = run_sql(build_sql_statement(name), messy_dir)
        assert_same_rows(
            spark.table(f"shop.{name}").select(expected.column_names), expected
        )

    assert run("publish", destination=destination, **warehouse_options) == 0
    assert run("verify", destination=destination) == 0
    assert run("dashboard", destination=destination) == 0
    assert "Conversion Funnel" in capsys.readouterr().out
    release_path = publish.get_current_release_path(spark, str(destination))
    published_files = list_data_files(destination)

    # An interrupted rebuild must not be published based on the previous build's audit results.
    negative_revenue_path = input_path(
        write_inputs(tmp_path, web_events=[purchase("T1", -1.0)]), "web_events"
    )
    with stopping_at(
        Warehouse, "replace", lambda _, name, df: name == "stg_item_events"
    ):
        run("build", events=negative_revenue_path, **warehouse_options)
    assert run("publish", destination=destination, **warehouse_options) == 1

    caplog.clear()
    assert run("build", events=negative_revenue_path, **warehouse_options) == 1
    assert (
        "nonnegative_order_revenue); see shop.dq_results" in caplog.text
        and "weekly_trend" not in caplog.text
    )
    assert collect_rows(spark.table("shop.fct_orders"), "order_revenue_usd") == [-1.0]
    assert run("publish", destination=destination, **warehouse_options) == 1
    assert (
        publish.get_current_release_path(spark, str(destination)),
        list_data_files(destination),
    ) == (release_path, published_files)

    (funnel_file,) = list_data_files(Path(release_path) / "ordered_funnel")
    funnel_file.write_text(funnel_file.read_text().replace("Purchase", "purchase"))
    assert run("verify", destination=destination) == 1
    assert "is stale: 1 changed" in caplog.text


def test_feed_and_late_events_stream_from_shards_to_live_tables(spark, tmp_path):
    feed_lines = [(1, "feed.json", json.dumps(purchase("T1")))]
    late_events = [with_delivery_time(purchase("T2", at=DAY), 2 * DAY)]
    data_dir = write_inputs(tmp_path, event_feed=feed_lines, late_events=late_events)
    shards_dir = tmp_path / "shards"
    assert (
        run(
            "ingest",
            feed=input_path(data_dir, "event_feed"),
            shards=shards_dir,
            quarantine=tmp_path / "rejected",
        )
        == 0
    )
    assert (
        run("merge-late", late=input_path(data_dir, "late_events"), shards=shards_dir)
        == 0
    )
    assert run("stream", "live_orders", events=shards_dir, namespace="live") == 0
    assert sorted(collect_rows(spark.table("live.live_orders"), "transaction_id")) == [
        "T1",
        "T2",
    ]
    assert run("stream", "live_events", events=shards_dir, namespace="live") == 0
    assert sorted(collect_rows(spark.table("live.live_events"), "transaction_id")) == [
        "T1",
        "T2",
    ]


def test_refresh_excludes_events_delivered_after_cutoff(spark, tmp_path):
    late_events = [
        with_delivery_time(purchase("T1", revenue), day * DAY)
        for day, revenue in ((1, 20.0), (3, 30.0))
    ]
    data_dir = write_inputs(
        tmp_path, web_events=[purchase("T1", 10.0)], late_events=late_events
    )
    assert (
        run(
            "start-refresh",
            events=input_path(data_dir, "web_events"),
            namespace="fresh",
        )
        == 0
    )
    late_events_path = input_path(data_dir, "late_events")
    assert (
        run(
            "refresh",
            late=late_events_path,
            namespace="fresh",
            delivered_before="2020-11-04",
        )
        == 0
    )
    assert collect_rows(spark.table("fresh.mart_daily_performance"), "revenue_usd") == [
        20.0
    ]
    assert run("run", "mart_weekly_executive", "top_products", namespace="fresh") == 0
    assert (
        run("audit", events=input_path(data_dir, "web_events"), namespace="fresh") == 0
    )
    assert (
        spark.table("fresh.stg_events").count()
        == spark.table("fresh.delivery_log").count()
        == 2
    )


def test_query_applies_date_window_and_overwrites_table(spark, tmp_path):
    data_dir = write_inputs(tmp_path, web_events=[event(), event(at=DAY)])
    assert (
        run(
            "query",
            "profile_coverage",
            data=data_dir,
            start="2020-11-03",
            output=tmp_path / "result",
        )
        == 0
    )
    assert collect_rows(pq.read_table(tmp_path / "result"), "event_count") == [1]
    for start, expected_count in (("2020-11-02", 2), ("2020-11-03", 1)):
        assert (
            run("query", "stg_events", data=data_dir, start=start, namespace="kept")
            == 0
        )
        assert spark.table("kept.stg_events").count() == expected_count


def test_saved_model_scores_later_events(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, web_events=[event(), event(at=70 * DAY, session=2)]
    )
    assert (
        run("query", "purchase_propensity", data=data_dir, location=tmp_path / "models")
        == 0
    )
    model_path = tmp_path / "models" / "propensity_model.json"
    events_path = input_path(data_dir, "web_events")
    assert (
        run(
            "score",
            model=model_path,
            events=events_path,
            start="2021-01-01",
            output=tmp_path / "scores",
        )
        == 0
    )
    assert collect_rows(pq.read_table(tmp_path / "scores")) == [("u1.2", 0.0)]


def test_missing_inputs_fail_with_one_line_error(spark, tmp_path, caplog):
    assert run("build", events=tmp_path / "absent", namespace="unused") == 1
    assert run("verify", destination=tmp_path) == 1
    assert (
        "absent does not exist" in caplog.text
        and "nothing has been published" in caplog.text
    )


@pytest.mark.parametrize(
    "options",
    [{"namespace": "a;b"}, {"start": "2020-11-31"}, {"end": "2019-01-01"}],
    ids=str,
)
def test_invalid_arguments_exit_with_usage_error(options):
    with pytest.raises(SystemExit, match="2"):
        run("build", **{"events": "events", "namespace": "shop"} | options)
