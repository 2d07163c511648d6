"""Queries that run a streaming job over the whole export and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.inputs import input_path
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming import jobs
from shoptrail.streaming.runner import StreamTarget, read_event_stream
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    event_stream = read_event_stream(spark, input_path(data_dir, "web_events"))
    jobs.LIVE_JOBS[table_name](
        event_stream, StreamTarget(warehouse, window)
    ).awaitTermination()
    return warehouse.read(table_name).drop(*jobs.PARTITION_COLUMNS)


def stream_stg_events(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Stream flattened events into staging exactly once as their files arrive."""
    return _run_stream_and_read(spark, data_dir, jobs.EVENTS_TABLE, window)


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly counts of funnel events and of purchases without revenue."""
    return _run_stream_and_read(spark, data_dir, jobs.HOURLY_FUNNEL_TABLE)


def stream_session_rollup(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Stream session aggregates with timing, engagement and funnel flags."""
    return _run_stream_and_read(spark, data_dir, jobs.SESSIONS_TABLE, window)


def stream_govern_orders(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Stream deduplicated orders."""
    return _run_stream_and_read(spark, data_dir, jobs.ORDERS_TABLE, window)


def stream_funnel_paths(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Stream each session's progress through the ordered funnel, by event time."""
    return _run_stream_and_read(spark, data_dir, jobs.FUNNEL_PATHS_TABLE, window)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Stream carts that were abandoned for an hour without a purchase."""
    return _run_stream_and_read(spark, data_dir, jobs.ABANDONED_CARTS_TABLE, window)
