"""Tests for daily shards, late-arriving events and JSON feed ingestion."""

import json
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name, regexp_extract
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from shoptrail.operators import staging
from shoptrail.operators.skew import MAX_ROWS_PER_TASK_KEY, get_max_rows_per_task
from shoptrail.queries.loading import ingest_event_feed
from shoptrail.sources import feed, files, shards
from shoptrail.sources.inputs import EVENT_SCHEMA, read_input
from tests.builders import (
    DAY,
    collect_by_key,
    list_data_files,
    with_delivery_time,
    event,
    make_df,
    collect_rows,
)
from tests.compare import assert_same_rows
from tests.faults import stopping_at


def test_shards_round_trip_events_with_any_event_date_string(
    spark, messy_dir, tmp_path
):
    raw_df = read_input(spark, messy_dir, "web_events")
    path = str(tmp_path / "events")
    shards.write_shards(raw_df, path)
    assert sorted(map(repr, collect_rows(shards.read_shards(spark, path)))) == sorted(
        map(repr, collect_rows(raw_df))
    )


def count_rows_per_write_task(stored_df):
    return collect_rows(
        stored_df.groupBy(regexp_extract(input_file_name(), r"part-(\d+)", 1)).count(),
        "count",
    )


@pytest.mark.parametrize("other_splits", [0, 64])
def test_skewed_split_or_day_is_written_by_multiple_tasks(
    skewed_spark, tmp_path, other_splits
):
    large_day_df = make_df(
        skewed_spark, "web_events", [event(at=at) for at in range(480)]
    ).coalesce(1)
    small_day_df = make_df(
        skewed_spark, "web_events", [event(at=DAY + at) for at in range(64)]
    )
    raw_df = (
        large_day_df.union(small_day_df.repartition(other_splits))
        if other_splits
        else large_day_df
    )
    path = str(tmp_path / "events")
    shards.write_shards(raw_df, path)
    stored_df = shards.read_shards(skewed_spark, path)
    assert max(count_rows_per_write_task(stored_df)) <= 2 * get_max_rows_per_task(
        skewed_spark
    )
    assert sorted(map(repr, collect_rows(stored_df))) == sorted(
        map(repr, collect_rows(raw_df))
    )


@pytest.mark.parametrize(("by_time", "shuffles"), [(True, 0), (False, 1)])
def test_export_is_read_in_small_splits_and_shuffled_only_if_unsorted(
    spark, tmp_path, by_time, shuffles
):
    session = spark.newSession()
    export_path = str(tmp_path / "export")
    path = str(tmp_path / "events")
    session.conf.set(MAX_ROWS_PER_TASK_KEY, 24)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    events = [
        event(at=(at // 96 if by_time else at % 10) * DAY + at) for at in range(960)
    ]
    make_df(session, "web_events", events).coalesce(1).write.option(
        "maxRecordsPerFile", 24
    ).parquet(export_path)
    raw_df = session.read.parquet(export_path)
    with mock.patch.object(
        raw_df, "repartitionByRange", wraps=raw_df.repartitionByRange
    ) as repartition_spy:
        shards.write_shards(raw_df, path)
    rows_per_task = count_rows_per_write_task(shards.read_shards(session, path))
    assert (
        repartition_spy.call_count == shuffles
        and sum(rows_per_task) == 960
        and max(rows_per_task) <= 48
    )
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_scan_prunes_partitions_outside_date_window(spark, tmp_path):
    path = tmp_path / "events"
    shards.write_shards(
        make_df(spark, "web_events", [event(), event(event_date="20201131")]), str(path)
    )
    # This file is deliberately corrupt, so any job that reads it will fail.
    (path / "event_date=20201131" / "part-9.parquet").write_text("not Parquet")
    assert collect_rows(shards.scan_events(spark, str(path)), "event_date") == [
        "20201102"
    ]


def test_merge_inserts_first_delivery_of_new_events_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "events")
    existing_event = event(user=None, platform="stored")
    shards.write_shards(
        make_df(spark, "web_events", [existing_event, existing_event]), path
    )
    original_files = list_data_files(path)
    deliveries = (
        with_delivery_time(event(at=DAY, platform=f"day {day}"), day * DAY)
        for day in (5, 3)
    )
    late_df = make_df(
        spark, "late_events", [with_delivery_time(existing_event, DAY), *deliveries]
    )
    assert sorted(collect_rows(shards.merge_late_events(late_df, path))) == [
        ("20201102", 0, 1),
        ("20201103", 1, 1),
    ]
    assert collect_rows(shards.merge_late_events(late_df, path), "inserted_rows") == [
        0,
        0,
    ]
    assert sorted(collect_rows(shards.read_shards(spark, path), "platform")) == [
        "day 3",
        "stored",
        "stored",
    ]
    assert list_data_files(f"{path}/event_date=20201102") == original_files


def coerce_to_type(value, data_type):
    """Coerce a parsed JSON value to the given Spark type, raising ValueError on a mismatch."""
    match data_type, value:
        case _, None:
            return None
        case StringType(), _:
            return (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
        case LongType(), int() if (
            not isinstance(value, bool) and -(2**63) <= value < 2**63
        ):
            return value
        case DoubleType(), int() | float() if not isinstance(value, bool):
            return float(value)
        case ArrayType(), list():
            return [coerce_to_type(element, data_type.elementType) for element in value]
        case StructType(), dict():
            return {
                field.name: coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
    raise ValueError(f"{value!r} is not {data_type}")


def is_valid_shard_suffix(suffix):
    try:
        return f"{datetime.strptime(suffix or '', '%Y%m%d'):%Y%m%d}" == suffix
    except ValueError:
        return False


def classify_payload_reference(payload, schema):
    try:
        parsed = coerce_to_type(json.loads(payload or ""), schema)
    except ValueError:
        parsed = None
    if parsed is None:
        return "malformed", None
    if not is_valid_shard_suffix(parsed["event_date"]):
        return "bad_date", None
    if parsed["event_timestamp"] is None:
        return "missing_timestamp", None
    return ("accepted", parsed) if parsed["event_name"] else ("missing_name", None)


def test_feed_validation_matches_strict_json_parser(spark, data_dir):
    schema = StructType.fromDDL(EVENT_SCHEMA)
    feed_df = read_input(spark, data_dir, "event_feed")
    reference = {
        line_id: classify_payload_reference(payload, schema)
        for line_id, payload in collect_rows(feed_df, "line_id", "payload")
    }
    ingested_df = ingest_event_feed(spark, data_dir)
    assert collect_by_key(ingested_df, "line_id", "status") == {
        line_id: status for line_id, (status, _) in reference.items()
    }
    valid_events = [
        parsed | {"line_id": line_id}
        for line_id, (_, parsed) in reference.items()
        if parsed
    ]
    expected_df = staging.flatten_events(
        make_df(spark, f"line_id BIGINT, {EVENT_SCHEMA}", valid_events), ["line_id"]
    )
    accepted_df = ingested_df.filter("status = 'accepted'").drop("status")
    assert_same_rows(accepted_df, expected_df.select(accepted_df.columns))


def test_parse_feed_rejects_json_injection(spark):
    # Synthetic payloads: all but the last try to break out of the JSON wrapper used for parsing.
    valid_json = '{"event_date":"20201101","event_timestamp":1,"event_name":"a%s"}'
    payloads = [
        '{}],"events":[' + valid_json,
        '{}],"events":[{},' + valid_json,
        valid_json + '],"x":[{}',
        f"{valid_json},{valid_json}",
        valid_json,
    ]
    feed_df = make_df(
        spark,
        "event_feed",
        [(line_id, "feed.json", payload) for line_id, payload in enumerate(payloads)],
    )
    assert collect_rows(feed.parse_feed(feed_df).orderBy("line_id"), "status") == [
        "malformed"
    ] * 4 + ["accepted"]


def test_feed_ingestion_is_idempotent_across_restarts_and_reruns(spark, tmp_path):
    # The last payload is deliberately truncated.
    payloads = (json.dumps(event()), json.dumps(event()), '{"event_name": "pa')
    feed_df = make_df(
        spark,
        "event_feed",
        [(line_id, "feed.json", payload) for line_id, payload in enumerate(payloads)],
    )
    paths = str(tmp_path / "events"), str(tmp_path / "quarantine")
    with stopping_at(files, "make_folder", lambda _, path: path == paths[1]):
        feed.ingest_feed(feed_df, *paths)
    for _ in range(2):
        result = feed.ingest_feed(feed_df, *paths)
        assert sorted(collect_rows(result.accepted, "line_id")) == [0, 1]
        assert collect_rows(result.quarantined) == [
            ("feed.json", 2, payloads[2], "malformed")
        ]
