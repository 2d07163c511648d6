"""Incrementally refresh stored tables from late events, matching a full rebuild without rereading old raw events.

The warehouse also stores the mergeable state of every session and order, partitioned by a bucket derived from the
key. A run reads the buckets of the delivered keys, and rewrites only those buckets and the affected date partitions.

A run first computes all changes and persists them with a plan. Only then does it modify tables, and every step
from there is idempotent. An interrupted run has therefore either changed nothing or is completed by the next run.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct

from shoptrail.functions.keys import session_bucket, user_bucket
from shoptrail.functions.measures import total
from shoptrail.operators import orders, performance, products, sessions
from shoptrail.operators.changes import with_change_kind
from shoptrail.operators.frames import union_with_label
from shoptrail.operators.quality import ONE_CENT
from shoptrail.operators.skew import lookup_join
from shoptrail.plans import build, publish, stored
from shoptrail.plans.build import DELIVERY_LOG_TABLE, STAGING_TABLES, WAREHOUSE_TABLES
from shoptrail.plans.parallel import run_concurrently
from shoptrail.plans.tables import ShopTables
from shoptrail.sources import deliveries, files
from shoptrail.sources.scratch import materialize, scope
from shoptrail.sources.warehouse import (
    PRODUCTION_LAYOUTS,
    Layout,
    MissingTableError,
    Warehouse,
    collect_partition_values,
)

logger = logging.getLogger(__name__)

SESSIONS, ORDERS, DAILY_MART = CORE_TABLES = (
    "fct_sessions",
    "fct_orders",
    "mart_daily_performance",
)
ITEMS = "stg_item_events"
PRODUCT_MART = "mart_product_performance"
SESSION_STATE = "session_state"
ORDER_STATE = "order_state"

_UPSERT_KEYS = {
    SESSION_STATE: "session_key",
    SESSIONS: "session_key",
    ORDER_STATE: "order_key",
    ORDERS: "order_key",
}

_LAYOUTS = {
    **PRODUCTION_LAYOUTS,
    SESSION_STATE: Layout("bucket"),
    ORDER_STATE: Layout("bucket"),
    DELIVERY_LOG_TABLE: Layout("delivery", already_grouped=True),
}


class RefreshMismatchError(RuntimeError):
    """Raised when the recomputed daily mart does not reconcile with the fact tables and the delivered events."""


@dataclass(frozen=True)
class _RefreshPlan:
    """Plan for one `delivery`: the target `tables`, their affected `partitions` and expected control totals (`balance`)."""

    delivery: int
    tables: Sequence[str]
    partitions: Mapping[str, Sequence[str]]
    balance: Mapping[str, float]


def _pending(warehouse: Warehouse, name: str = "plan.json") -> str:
    return f"{warehouse.location}/_refresh/{name}"


def _add_delivery_metadata(log_entries: DataFrame, delivery_id: int) -> DataFrame:
    return log_entries.withColumns(
        {"delivery": lit(delivery_id), "logged_at": current_timestamp()}
    )


def init_incremental_tables(
    tables: ShopTables,
    warehouse: Warehouse,
    table_names: Sequence[str] = WAREHOUSE_TABLES,
) -> None:
    """Write all twelve tables, the `CORE_TABLES` or only fact tables, plus the state needed for incremental refresh."""
    if not (
        set(table_names) <= {SESSIONS, ORDERS}
        or set(table_names) in ({*CORE_TABLES}, {*WAREHOUSE_TABLES})
    ):
        raise ValueError(
            f"a refresh keeps facts alone, both facts and {DAILY_MART}, or all tables"
        )
    warehouse = warehouse.with_layouts(_LAYOUTS)
    build.write_tables(tables, warehouse, table_names, shared=["session_summaries"])
    files.write_json(tables.spark, _pending(warehouse), None)
    state_tables = {
        SESSION_STATE: tables.session_summaries.withColumn("bucket", session_bucket()),
        ORDER_STATE: tables.fct_orders.withColumn("bucket", user_bucket()),
    }
    run_concurrently(
        tables.spark,
        lambda name: warehouse.replace(name, state_tables[name]),
        state_tables,
    )
    warehouse.replace(
        DELIVERY_LOG_TABLE,
        _add_delivery_metadata(deliveries.build_log_entry(tables.spark, None, 0), 0),
    )


def _resume_pending_refresh(warehouse: Warehouse) -> Warehouse:
    """Complete any interrupted refresh and return the warehouse with the refresh layouts applied."""
    if (
        not warehouse.exists(DELIVERY_LOG_TABLE)
        or warehouse.read(DELIVERY_LOG_TABLE).isEmpty()
    ):
        raise MissingTableError(f"{warehouse.location} is not set up for refreshes")
    warehouse = warehouse.with_layouts(_LAYOUTS)
    if pending_plan := files.read_json(warehouse.spark, _pending(warehouse)):
        _execute_refresh_plan(warehouse, _RefreshPlan(**pending_plan))
    return warehouse


def apply_deliveries(
    warehouse: Warehouse, late_path: str, delivered_before: datetime | None = None
) -> None:
    """Apply unprocessed rows from the Parquet files at `late_path`, up to an optional cutoff."""
    with scope(warehouse.spark):
        warehouse, window = _resume_pending_refresh(warehouse), build.read_build_window(
            warehouse
        )
        late_events, log_entries = deliveries.read_unapplied_rows(
            warehouse.read(DELIVERY_LOG_TABLE), late_path, window, delivered_before
        )
        if not log_entries.isEmpty():
            _execute_refresh_plan(
                warehouse,
                _prepare_refresh_plan(
                    warehouse, ShopTables(late_events, window), log_entries
                ),
            )


def apply_delivery(
    warehouse: Warehouse, delivery_name: str, late_events: DataFrame
) -> None:
    """Apply a DataFrame of raw events from any source, unless a delivery with this name was already applied."""
    with scope(warehouse.spark):
        warehouse, late_tables = _resume_pending_refresh(warehouse), ShopTables(
            late_events, build.read_build_window(warehouse)
        )
        if (
            warehouse.read(DELIVERY_LOG_TABLE)
            .filter(col("source") == delivery_name)
            .isEmpty()
        ):
            log_entry = deliveries.build_log_entry(
                warehouse.spark, delivery_name, late_tables.source_events.count()
            )
            _execute_refresh_plan(
                warehouse, _prepare_refresh_plan(warehouse, late_tables, log_entry)
            )


def refresh_and_release(
    warehouse: Warehouse,
    raw_events: DataFrame,
    late_path: str,
    destination: str,
    delivered_before: datetime | None = None,
) -> str:
    """Apply the deliveries, audit the tables against the `raw_events` export, publish them and return the release.

    On `QualityGateError`, the refreshed tables and their audit stay in place and the previous release stays current.
    """
    apply_deliveries(warehouse, late_path, delivered_before)
    stored.audit_warehouse(warehouse, raw_events)
    return publish.publish(warehouse, destination)


def _read_state_for_keys(
    warehouse: Warehouse, table_name: str, keys_df: DataFrame, bucket_expr: Column
) -> DataFrame:
    """Read the stored state for the keys in the single-column `keys_df`, scanning only their buckets."""
    pruned_state = warehouse.read(
        table_name, collect_partition_values(keys_df, bucket_expr)
    ).drop("bucket")
    return materialize(
        lookup_join(
            pruned_state, keys_df.distinct(), keys_df.columns, "left_semi"
        ).select(*pruned_state.columns)
    )


def _compute_fact_updates(
    warehouse: Warehouse, late_tables: ShopTables
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Return the rows to upsert into the fact and state tables, and the existing fact rows they replace."""
    new_sessions = late_tables.session_summaries
    new_orders = late_tables.governed_orders
    # A late order renumbers that user's subsequent orders, so read all orders of the users in the delivery.
    old_orders = _read_state_for_keys(
        warehouse, ORDER_STATE, new_sessions.select("user_pseudo_id"), user_bucket()
    )
    merged_orders = orders.merge_orders(
        new_orders.union(old_orders.select(*new_orders.columns))
    )

    # A late purchase can reassign an order away from a session with no late events, or increase its revenue there.
    previous_session_keys = old_orders.join(
        new_orders, "order_key", "left_semi"
    ).select("session_key")
    affected_session_keys = previous_session_keys.union(
        new_sessions.select("session_key")
    )
    old_sessions = _read_state_for_keys(
        warehouse, SESSION_STATE, affected_session_keys, session_bucket()
    )
    summaries = materialize(
        sessions.merge_session_summaries(old_sessions.unionByName(new_sessions))
    )

    # All other sessions are unchanged, so their attributes can be taken from their stored orders.
    session_columns = ["session_key", "has_purchase", *orders.SESSION_ATTRIBUTES]
    stored_session_attrs = (
        old_orders.withColumn("has_purchase", lit(1)).select(session_columns).distinct()
    )
    session_attrs = stored_session_attrs.join(summaries, "session_key", "left_anti")
    session_attrs = session_attrs.union(
        sessions.enrich_sessions(summaries).select(session_columns)
    )
    order_diff = with_change_kind(
        orders.fct_orders(orders.with_order_sequence(merged_orders), session_attrs),
        old_orders,
        "order_key",
    )
    changed_orders = materialize(
        order_diff.filter("change_kind != 'unchanged'").drop("change_kind")
    )
    upserts = {
        SESSION_STATE: summaries.withColumn("bucket", session_bucket()),
        SESSIONS: sessions.fct_sessions(summaries, merged_orders),
        ORDER_STATE: changed_orders.withColumn("bucket", user_bucket()),
        ORDERS: changed_orders,
    }
    return upserts, {
        SESSIONS: old_sessions,
        ORDERS: old_orders.join(changed_orders, "order_key", "left_semi"),
    }


def _get_affected_product_dates(
    warehouse: Warehouse, late_items: DataFrame
) -> DataFrame:
    """Return the dates of the late item events and of the stored purchase lines they duplicate."""
    old_lines, new_lines = (
        products.purchase_lines(items).select(
            struct("order_key", "item_offset").alias("line"), "event_date"
        )
        for items in (warehouse.read(ITEMS), late_items)
    )
    return (
        old_lines.join(new_lines, "line", "left_semi")
        .select("event_date")
        .union(late_items.select("event_date"))
    )


def _compute_control_totals(
    warehouse: Warehouse, partitions: Mapping[str, Sequence[str]]
) -> dict[str, float]:
    """Return the daily mart's event count and mart-minus-fact sessions, orders and revenue for the affected dates."""
    signed_measures = (
        warehouse.read(DAILY_MART, partitions[SESSIONS])
        .select("events", "sessions", "transactions", "revenue_usd")
        .union(
            warehouse.read(SESSIONS, partitions[SESSIONS]).selectExpr(
                "0", "-1", "0", "0"
            )
        )
        .union(
            warehouse.read(ORDERS, partitions[ORDERS]).selectExpr(
                "0", "0", "-1", "-order_revenue_usd"
            )
        )
    )
    return (
        signed_measures.agg(
            *(total(name).alias(name) for name in signed_measures.columns)
        )
        .first()
        .asDict()
    )


def _prepare_refresh_plan(
    warehouse: Warehouse, late_tables: ShopTables, log_entries: DataFrame
) -> _RefreshPlan:
    """Write the pending changes from the late rows, then the plan, without modifying any table."""
    spark = warehouse.spark
    table_names = list(
        filter(warehouse.exists, (*WAREHOUSE_TABLES, SESSION_STATE, ORDER_STATE))
    )
    delivery_id = (
        warehouse.read(DELIVERY_LOG_TABLE).agg(F.max("delivery")).first()[0] + 1
    )
    late_tables.keep(*(name for name in STAGING_TABLES if name in table_names)).keep(
        "session_summaries", "governed_orders"
    )
    upserts, replaced_rows = _compute_fact_updates(warehouse, late_tables)
    pending_rows = (
        upserts
        | late_tables.named(STAGING_TABLES)
        | {DELIVERY_LOG_TABLE: _add_delivery_metadata(log_entries, delivery_id)}
    )

    def write_pending_rows(name: str) -> None:
        if name in STAGING_TABLES:
            warehouse.write_like(name, pending_rows[name], _pending(warehouse, name))
        else:
            pending_rows[name].write.parquet(
                _pending(warehouse, name), mode="overwrite"
            )

    run_concurrently(
        spark,
        write_pending_rows,
        [name for name in pending_rows if name in (*table_names, DELIVERY_LOG_TABLE)],
    )
    partition_dfs = {
        name: df.select(_LAYOUTS[name].partition_by) for name, df in upserts.items()
    }
    partition_dfs |= {
        name: partition_dfs[name].union(df.select(partition_dfs[name].columns))
        for name, df in replaced_rows.items()
    }
    if PRODUCT_MART in table_names and not late_tables.stg_item_events.isEmpty():
        partition_dfs[PRODUCT_MART] = _get_affected_product_dates(
            warehouse, late_tables.stg_item_events
        )
    string_partition_dfs = {
        name: df.select(df[0].cast("string")) for name, df in partition_dfs.items()
    }
    partitions = {name: [] for name in (*upserts, PRODUCT_MART)}
    for name, partition in (
        union_with_label("table", string_partition_dfs).distinct().collect()
    ):
        partitions[name].append(partition)

    expected_totals = (
        _compute_control_totals(warehouse, partitions)
        if DAILY_MART in table_names
        else {}
    )
    if expected_totals:
        expected_totals["events"] += late_tables.session_summaries.agg(
            total("event_count")
        ).first()[0]
    plan = _RefreshPlan(delivery_id, table_names, partitions, expected_totals)
    files.write_json(spark, _pending(warehouse), asdict(plan))
    return plan


def _execute_refresh_plan(warehouse: Warehouse, plan: _RefreshPlan) -> None:
    spark = warehouse.spark

    def apply_pending_rows(name: str) -> None:
        if name in STAGING_TABLES:
            warehouse.adopt(name, _pending(warehouse, name))
        else:
            warehouse.upsert(
                name,
                spark.read.parquet(_pending(warehouse, name)),
                _UPSERT_KEYS[name],
                plan.partitions[name],
            )

    def recompute_mart(name: str) -> None:
        warehouse.recover(name)
        if name == DAILY_MART:
            _recompute_daily_mart(warehouse, plan)
        elif plan.partitions[PRODUCT_MART]:
            _recompute_product_mart(warehouse, plan.partitions[PRODUCT_MART])

    build.invalidate_audit(warehouse)
    run_concurrently(
        spark,
        apply_pending_rows,
        [name for name in plan.tables if name in (*STAGING_TABLES, *_UPSERT_KEYS)],
    )
    run_concurrently(
        spark,
        recompute_mart,
        [name for name in plan.tables if name in (DAILY_MART, PRODUCT_MART)],
    )
    # The other marts count distinct users or track customers across all dates, so rebuild them from the full facts.
    stored.run_from_warehouse(
        warehouse,
        [
            name
            for name in plan.tables
            if name in stored.TABLE_DEPENDENCIES.keys() - _LAYOUTS
        ],
    )
    warehouse.load_partition(
        DELIVERY_LOG_TABLE,
        spark.read.parquet(_pending(warehouse, DELIVERY_LOG_TABLE)),
        plan.delivery,
    )
    files.write_json(spark, _pending(warehouse), None)
    logger.info("delivery %d applied to %s", plan.delivery, warehouse.location)


def _recompute_daily_mart(warehouse: Warehouse, plan: _RefreshPlan) -> None:
    dates = plan.partitions[SESSIONS]
    warehouse.replace_partitions(
        DAILY_MART,
        performance.mart_daily_performance(warehouse.read(SESSIONS, dates)),
        dates,
    )
    actual_totals = _compute_control_totals(warehouse, plan.partitions)
    if mismatches := [
        name
        for name, expected in plan.balance.items()
        if abs(actual_totals[name] - expected) > ONE_CENT
    ]:
        raise RefreshMismatchError(
            f"after delivery {plan.delivery}, {DAILY_MART} does not add up in {', '.join(mismatches)}"
        )


def _recompute_product_mart(warehouse: Warehouse, dates: Sequence[str]) -> None:
    # A purchase line can have duplicates on any date, so read purchases from all dates. They are clustered separately.
    non_purchase_items = warehouse.read(ITEMS, dates).filter("event_name != 'purchase'")
    deduplicated_items = products.deduplicate_item_purchases(
        non_purchase_items.union(
            warehouse.read(ITEMS).filter("event_name = 'purchase'")
        )
    )
    mart_df = products.mart_product_performance(
        deduplicated_items.filter(col("event_date").cast("string").isin(dates))
    )
    warehouse.replace_partitions(PRODUCT_MART, mart_df, dates)
