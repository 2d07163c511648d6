"""Streaming versions of the batch tables. They use the same operators and match once all input is processed.

No job sets a watermark: a late event always updates its session, order or hour. State is one small row per
key, and events are pre-aggregated before the shuffle, so very large sessions do not cause skew. The state also
tracks the date partitions that may hold each key, so a micro-batch reads and rewrites only affected partitions.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.keys import session_bucket
from shoptrail.functions.times import month_start, utc_date
from shoptrail.operators import carts, funnels, monitoring, orders, sessions, staging
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import (
    Layout,
    Warehouse,
    collect_partition_values,
    apply_upsert,
)
from shoptrail.streaming.runner import StreamTarget

EVENTS_TABLE = "live_events"
HOURLY_FUNNEL_TABLE = "live_hourly_funnel"
SESSIONS_TABLE = "live_sessions"
ORDERS_TABLE = "live_orders"
FUNNEL_PATHS_TABLE = "live_funnel_paths"
ABANDONED_CARTS_TABLE = "live_abandoned_carts"

_FUNNEL_MARKS_TABLE = "live_funnel_marks"
_CART_ACTIVITY_TABLE = "live_cart_activity"

# Tables without a date column get one of these derived columns, used only for partitioning.
PARTITION_COLUMNS = ("utc_day", "utc_month")

LIVE_LAYOUTS = {
    EVENTS_TABLE: Layout("event_date"),
    SESSIONS_TABLE: Layout("session_date"),
    ORDERS_TABLE: Layout("order_date"),
    HOURLY_FUNNEL_TABLE: Layout("utc_month"),
    FUNNEL_PATHS_TABLE: Layout("utc_day"),
    _FUNNEL_MARKS_TABLE: Layout("bucket"),
    ABANDONED_CARTS_TABLE: Layout("utc_day"),
    _CART_ACTIVITY_TABLE: Layout("utc_day", ("kind",)),
}


def _start_upsert_stream(
    target: StreamTarget, table_name: str, agg_df: DataFrame, key_col: str
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Its `places` column lists the partitions that may hold each row."""
    warehouse = target.warehouse.with_layouts(LIVE_LAYOUTS)

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(
            table_name,
            batch_df.drop("places"),
            key_col,
            warehouse.locate(table_name, batch_df, key_col, "places"),
        )

    return target.on_changes(table_name, agg_df, upsert_batch)


def stage_events(raw: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append flattened events, partitioned by date. The file sink's metadata log gives exactly-once output."""
    warehouse = target.warehouse.with_layouts(LIVE_LAYOUTS)
    events_df = staging.stg_events(raw, target.window)
    warehouse.declare(EVENTS_TABLE, events_df.schema)
    warehouse.register(EVENTS_TABLE)
    writer = events_df.writeStream.format("parquet").partitionBy(
        LIVE_LAYOUTS[EVENTS_TABLE].partition_by
    )
    return target.start(
        EVENTS_TABLE, writer.option("path", warehouse.path(EVENTS_TABLE))
    )


def count_hourly_funnel(raw: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain hourly funnel event counts for all dates, regardless of the date window."""
    hourly_df = monitoring.hourly_funnel(raw).withColumn(
        "utc_month", month_start(utc_date("hour_start"))
    )
    return _start_upsert_stream(
        target,
        HOURLY_FUNNEL_TABLE,
        hourly_df.withColumn("places", array("utc_month")),
        "hour_start",
    )


def roll_up_sessions(raw: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain one row per session with its timing, engagement and funnel flags."""
    events_df = staging.stg_events(raw, target.window)
    partition_dates = sequence(F.min("event_date"), F.max("event_date"))
    return _start_upsert_stream(
        target,
        SESSIONS_TABLE,
        sessions.session_rollup(events_df, places=partition_dates),
        "session_key",
    )


def govern_orders(raw: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain one row per order, merging duplicate purchase events."""
    events_df = staging.stg_events(raw, target.window)
    partition_dates = sequence(F.min("order_date"), F.max("order_date"))
    return _start_upsert_stream(
        target,
        ORDERS_TABLE,
        orders.govern_orders(events_df, places=partition_dates),
        "order_key",
    )


def track_funnel_paths(
    raw: DataFrame,
    target: StreamTarget,
    stages: Sequence[funnels.FunnelStage] = funnels.PURCHASE_FUNNEL,
) -> StreamingQuery:
    """Maintain each session's path through the ordered funnel.

    A late view event can add any previously received event to the path, so funnel events are stored in the marks
    table, partitioned by session bucket. Each micro-batch recomputes its sessions from those partitions. A stage's
    timestamp can only move earlier, so later events for a stage already reached are dropped. Duplicates are harmless.
    """
    warehouse = target.warehouse.with_layouts(LIVE_LAYOUTS)
    join_keys = ["session_key"]

    def recompute_paths(batch_df: DataFrame) -> None:
        if not warehouse.exists(_FUNNEL_MARKS_TABLE):
            warehouse.declare(_FUNNEL_MARKS_TABLE, batch_df.schema)
        warehouse.recover(_FUNNEL_MARKS_TABLE)
        buckets = collect_partition_values(batch_df, "bucket")
        stored_df = lookup_join(
            warehouse.read(_FUNNEL_MARKS_TABLE, buckets),
            batch_df.select(join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        stage_times_df = materialize(
            funnels.compute_stage_times(stored_df.unionByName(batch_df), join_keys)
        )
        paths_df = stage_times_df.select(*join_keys, *funnels.time_columns(stages))
        paths_df = paths_df.withColumn("utc_day", utc_date(stages[0].time_column))
        affected_dates_df = paths_df.select("utc_day").union(
            stored_df.filter("stage = 0").select(utc_date("event_ts"))
        )
        # Write the paths first: if the batch is retried, the stored events still identify their previous partitions.
        warehouse.upsert(
            FUNNEL_PATHS_TABLE,
            paths_df,
            "session_key",
            collect_partition_values(affected_dates_df, "utc_day"),
        )
        can_affect_path = "(unix_micros(event_ts) > get(times, stage)) IS NOT TRUE"
        warehouse.append(
            _FUNNEL_MARKS_TABLE,
            lookup_join(batch_df, stage_times_df, join_keys, "left")
            .filter(can_affect_path)
            .drop("times"),
        )
        warehouse.compact(_FUNNEL_MARKS_TABLE, buckets)

    funnel_events_df = funnels.stage_events(
        staging.filter_session_events(staging.stg_events(raw, target.window)), stages
    )
    funnel_events_df = funnel_events_df.select(
        *join_keys, "event_ts", "stage", session_bucket().alias("bucket")
    )
    return target.on_changes(FUNNEL_PATHS_TABLE, funnel_events_df, recompute_paths)


def _aggregate_cart_activity(events_df: DataFrame) -> DataFrame:
    """Return one row per session with a cart, one per user and purchase time, and a `clock` row (max event time)."""
    stacked_df = events_df.selectExpr(
        "event_ts",
        """stack(3, 'cart', if(event_name = 'add_to_cart', session_key, NULL), user_pseudo_id,
                    'purchase', if(event_name = 'purchase', user_pseudo_id || '@' || unix_micros(event_ts), NULL),
                        user_pseudo_id,
                    'clock', '', NULL) AS (kind, subject, user_pseudo_id)""",
    )
    partition_dates = sequence(utc_date(F.max("event_ts")), utc_date(F.min("event_ts")))
    return (
        stacked_df.filter("subject IS NOT NULL")
        .groupBy("kind", "subject", "user_pseudo_id")
        .agg(
            F.max("event_ts").alias("latest_ts"),
            count("*").alias("events"),
            partition_dates.alias("places"),
        )
        .withColumns(
            {
                "activity_key": concat_ws(":", "kind", "subject"),
                "utc_day": utc_date("latest_ts"),
            }
        )
    )


def _recompute_abandoned_carts(
    warehouse: Warehouse, batch_df: DataFrame, affected_dates: set[date]
) -> None:
    """Recompute abandoned carts for the date partitions affected by a micro-batch.

    A purchase or an advance in event time affects only carts from the preceding hour, which can start on the
    previous day. The `clock` row is updated in every micro-batch that contains an event.
    """
    max_event_ts = timestamp_micros(
        lit(batch_df.agg(F.max(unix_micros("latest_ts"))).first()[0]).cast("long")
    )

    def find_abandoned_carts(activity_df: DataFrame) -> DataFrame:
        open_carts_df = activity_df.filter("kind = 'cart'").selectExpr(
            "subject AS session_key",
            "user_pseudo_id",
            "latest_ts AS last_cart_ts",
            "events AS cart_events",
        )
        purchases_df = activity_df.filter("kind = 'purchase'").selectExpr(
            "user_pseudo_id", "latest_ts AS purchase_ts"
        )
        return carts.abandoned_carts(
            open_carts_df, purchases_df, max_event_ts
        ).withColumn("utc_day", utc_date("last_cart_ts"))

    if not warehouse.exists(_CART_ACTIVITY_TABLE):
        warehouse.replace(ABANDONED_CARTS_TABLE, find_abandoned_carts(batch_df))
        return
    write_dates = {
        day - timedelta(days=offset) for day in affected_dates for offset in (0, 1)
    }
    read_dates = {
        day + timedelta(days=offset) for day in write_dates for offset in (0, 1)
    }
    merged_df = apply_upsert(
        warehouse.read(_CART_ACTIVITY_TABLE, read_dates), batch_df, "activity_key"
    )
    warehouse.recover(ABANDONED_CARTS_TABLE)
    warehouse.replace_partitions(
        ABANDONED_CARTS_TABLE,
        find_abandoned_carts(merged_df).filter(col("utc_day").isin(write_dates)),
        write_dates,
    )


def list_abandoned_carts(raw: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain the table of carts that were inactive for an hour of event time without a purchase."""
    warehouse = target.warehouse.with_layouts(LIVE_LAYOUTS)

    def process_batch(batch_df: DataFrame) -> None:
        affected_dates = warehouse.locate(
            _CART_ACTIVITY_TABLE, batch_df, "activity_key", "places"
        )
        batch_df = batch_df.drop("places")
        # Write the carts first: if the batch is retried, the stored activity still identifies their old partitions.
        _recompute_abandoned_carts(warehouse, batch_df, affected_dates)
        warehouse.upsert(_CART_ACTIVITY_TABLE, batch_df, "activity_key", affected_dates)

    return target.on_changes(
        ABANDONED_CARTS_TABLE,
        _aggregate_cart_activity(staging.stg_events(raw, target.window)),
        process_batch,
    )


LIVE_JOBS = {
    EVENTS_TABLE: stage_events,
    HOURLY_FUNNEL_TABLE: count_hourly_funnel,
    SESSIONS_TABLE: roll_up_sessions,
    ORDERS_TABLE: govern_orders,
    FUNNEL_PATHS_TABLE: track_funnel_paths,
    ABANDONED_CARTS_TABLE: list_abandoned_carts,
}
