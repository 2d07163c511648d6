"""Tests that streaming tables match batch results regardless of micro-batch boundaries, event order and restarts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pyarrow.parquet as pq
import pytest

from shoptrail.queries.catalog import build_sql_statement
from shoptrail.sources.inputs import EVENT_SCHEMA, input_path
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import jobs
from shoptrail.streaming.runner import StreamTarget, read_event_stream
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    make_arrow_table,
    collect_by_key,
    list_data_files,
    event,
    timestamp_at,
    purchase,
    collect_rows,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import unreadable

SQL_REFERENCE_BY_JOB = {
    jobs.EVENTS_TABLE: "stream_stg_events",
    jobs.HOURLY_FUNNEL_TABLE: "stream_hourly_funnel",
    jobs.SESSIONS_TABLE: "stream_session_rollup",
    jobs.ORDERS_TABLE: "stream_govern_orders",
    jobs.FUNNEL_PATHS_TABLE: "stream_funnel_paths",
    jobs.ABANDONED_CARTS_TABLE: "stream_abandoned_carts",
}


class StreamingJobRunner:
    """Test harness that restarts a streaming job for each new input file."""

    def __init__(self, spark, base_dir, table):
        self.table = table
        self.folder = base_dir / table
        self.numbers = count()
        (self.folder / "arrivals").mkdir(parents=True)
        session = spark.newSession()
        # Keep the shuffle partition count low: each partition opens its own state store on every start.
        session.conf.set("spark.sql.shuffle.partitions", 2)
        self.warehouse = Warehouse(session, location=str(self.folder / "tables"))

    def catch_up(self):
        raw_events_df = read_event_stream(
            self.warehouse.spark, str(self.folder / "arrivals")
        )
        jobs.LIVE_JOBS[self.table](
            raw_events_df, StreamTarget(self.warehouse)
        ).awaitTermination()
        return self.warehouse.read(self.table).drop(*jobs.PARTITION_COLUMNS)

    def receive(self, events):
        pq.write_table(
            make_arrow_table(EVENT_SCHEMA, events),
            self.folder / "arrivals" / f"{next(self.numbers)}.parquet",
        )
        return self.catch_up()

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash after writing the batch but before committing it."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            (
                self.folder / "tables" / "_checkpoints" / self.table / "commits" / name
            ).unlink()


@pytest.fixture(scope="module")
def streamed(spark, messy_dir, tmp_path_factory):
    """Return a future per streaming table, fed the messy events in three out-of-order files with the second batch replayed."""
    events = pq.read_table(input_path(messy_dir, "web_events")).to_pylist()
    base_dir = tmp_path_factory.mktemp("live")

    def run_job(table):
        runner = StreamingJobRunner(spark, base_dir, table)
        runner.receive(events[0::3])
        runner.receive(events[1::3])
        runner.forget_commit(1)
        runner.catch_up()
        return runner.receive(events[2::3])

    with ThreadPoolExecutor() as pool:
        return {table: pool.submit(run_job, table) for table in jobs.LIVE_JOBS}


@pytest.mark.parametrize("table", jobs.LIVE_JOBS)
def test_streaming_table_matches_batch_result(streamed, messy_dir, table):
    assert_same_rows(
        streamed[table].result(),
        run_sql(build_sql_statement(SQL_REFERENCE_BY_JOB[table]), messy_dir),
    )


def test_late_view_adds_previously_received_events_to_funnel_path(spark, tmp_path):
    runner = StreamingJobRunner(spark, tmp_path, jobs.FUNNEL_PATHS_TABLE)
    initial_df = runner.receive([event("add_to_cart", 0), event("view_item", DAY)])
    assert collect_rows(initial_df, "view_ts", "cart_ts") == [(timestamp_at(DAY), None)]
    assert collect_rows(
        runner.receive([event("view_item", -1)]), "view_ts", "cart_ts"
    ) == [(timestamp_at(-1), timestamp_at(0))]


def test_abandoned_carts_are_emitted_then_retracted_or_updated_across_midnight(
    spark, tmp_path
):
    runner = StreamingJobRunner(spark, tmp_path, jobs.ABANDONED_CARTS_TABLE)
    cart_time = 12 * HOUR - MINUTE

    def ingest_and_collect_carts(*events):
        return collect_by_key(runner.receive(events), "user_pseudo_id", "cart_events")

    cart_events = (
        event("add_to_cart", cart_time, user=user)
        for user in ("buyer", "browser", "gone")
    )
    assert (
        ingest_and_collect_carts(*cart_events, event(at=cart_time + HOUR, user=None))
        == {}
    )
    assert ingest_and_collect_carts(event(at=9 * DAY, user=None)) == {
        "buyer": 1,
        "browser": 1,
        "gone": 1,
    }
    late_events = purchase(
        "T1", at=cart_time + HOUR, user="buyer", session=None
    ), event("add_to_cart", 5 * DAY, user="browser")
    assert ingest_and_collect_carts(*late_events) == {"browser": 2, "gone": 1}


@pytest.mark.parametrize(
    "table",
    [
        jobs.SESSIONS_TABLE,
        jobs.ORDERS_TABLE,
        jobs.FUNNEL_PATHS_TABLE,
        jobs.ABANDONED_CARTS_TABLE,
    ],
)
def test_micro_batch_does_not_read_unrelated_date_partitions(spark, tmp_path, table):
    def make_visit_events(day):
        session_ids = {"user": f"u{day}", "session": day * DAY}
        browse_events = [
            event("view_item", day * DAY, **session_ids),
            event("add_to_cart", day * DAY + 1, **session_ids),
        ]
        return [
            *browse_events,
            purchase("T1", at=day * DAY, **session_ids),
            event(at=day * DAY + 2 * HOUR, user="robot"),
        ]

    runner = StreamingJobRunner(spark, tmp_path, table)
    runner.receive(make_visit_events(0) + make_visit_events(10) + make_visit_events(20))
    unrelated_files = [
        path
        for path in list_data_files(runner.warehouse.location)
        if path.parent.name.endswith(("11-12", "=10"))
    ]
    with unreadable(unrelated_files):
        runner.receive(make_visit_events(21))
    assert runner.warehouse.read(table).count() == 4 + (table == jobs.SESSIONS_TABLE)
