"""Define how each reporting table is derived from the raw events and upstream tables."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame

from shoptrail.operators import (
    comparisons,
    customers,
    funnels,
    orders,
    performance,
    products,
    quality,
    revenue,
    sessions,
    staging,
)
from shoptrail.plans.parallel import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


class ShopTables:
    """Reporting tables for one set of raw events, each a DataFrame derived lazily on first access.

    After `store`, `load` or `keep`, downstream tables not yet accessed read the persisted copy instead of
    recomputing it. Assigning to an attribute likewise overrides that table for its downstream tables.
    """

    def __init__(
        self, raw_events: DataFrame, window: DateWindow = DEFAULT_WINDOW
    ) -> None:
        self.spark = raw_events.sparkSession
        self.raw = raw_events
        self.window = window
        self._saved: set[str] = set()

    def named(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in names}

    def store(self, warehouse: Warehouse, *names: str) -> "ShopTables":
        """Overwrite the named tables in the warehouse concurrently. They should not depend on each other."""
        dfs = self.named(names)
        return self._save(
            run_concurrently(
                self.spark, lambda name: warehouse.replace(name, dfs[name]), names
            )
        )

    def load(self, warehouse: Warehouse, *names: str) -> "ShopTables":
        """Read the named tables from the warehouse. `fct_orders` also supplies the intermediate order tables."""
        loaded_tables = run_concurrently(self.spark, warehouse.read, names)
        if "fct_orders" in loaded_tables:
            loaded_tables["sequenced_orders"] = loaded_tables["fct_orders"].drop(
                *orders.SESSION_ATTRIBUTES
            )
            loaded_tables["governed_orders"] = loaded_tables["sequenced_orders"].drop(
                *orders.SEQUENCE_COLUMNS
            )
        return self._save(loaded_tables)

    def keep(self, *names: str) -> "ShopTables":
        """Materialize the named tables in the scratch directory, skipping any that are already persisted."""
        dfs = self.named(name for name in names if name not in self._saved)
        return self._save(
            run_concurrently(self.spark, lambda name: materialize(dfs[name]), dfs)
        )

    def keep_shared(self, *extra_names: str) -> "ShopTables":
        """Materialize the tables most reports depend on, plus `extra_names`, which should not depend on sessions."""
        return self.keep("governed_orders").keep(
            "fct_sessions", "mart_customer_summary", *extra_names
        )

    def _save(self, persisted_tables: dict[str, DataFrame]) -> "ShopTables":
        vars(self).update(persisted_tables)
        self._saved.update(persisted_tables)
        return self

    def _has(self, name: str) -> bool:
        """Return whether a table has already been derived, loaded or assigned, and so is worth reusing."""
        return name in vars(self)

    @cached_property
    def source_events(self) -> DataFrame:
        return self.raw.filter(self.window.contains_shard())

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw, self.window)

    @cached_property
    def stg_item_events(self) -> DataFrame:
        return staging.stg_item_events(self.raw, self.window)

    @cached_property
    def session_summaries(self) -> DataFrame:
        return sessions.summarize_sessions(self.stg_events)

    @cached_property
    def governed_orders(self) -> DataFrame:
        return orders.govern_orders(self.stg_events)

    @cached_property
    def governed_items(self) -> DataFrame:
        return products.deduplicate_item_purchases(self.stg_item_events)

    @cached_property
    def refunds(self) -> DataFrame:
        return revenue.aggregate_refunds(self.stg_events)

    @cached_property
    def sequenced_orders(self) -> DataFrame:
        return orders.with_order_sequence(self.governed_orders)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return sessions.fct_sessions(self.session_summaries, self.governed_orders)

    @cached_property
    def slim_sessions(self) -> DataFrame:
        """Session fact for channel and device reports, which avoids scanning the browser and geography columns."""
        if self._has("fct_sessions"):
            return self.fct_sessions
        summaries = sessions.summarize_sessions(
            self.stg_events, first_touch=sessions.ACQUISITION_AND_DEVICE_COLUMNS
        )
        return sessions.fct_sessions(summaries, self.governed_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        session_attrs = (
            self.fct_sessions
            if self._has("fct_sessions")
            else sessions.enrich_sessions(self.session_summaries)
        )
        return orders.fct_orders(self.sequenced_orders, session_attrs)

    @cached_property
    def mart_daily_performance(self) -> DataFrame:
        return performance.mart_daily_performance(self.fct_sessions)

    @cached_property
    def mart_weekly_executive(self) -> DataFrame:
        return performance.mart_weekly_executive(self.slim_sessions)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return products.mart_product_performance(self.governed_items)

    @cached_property
    def mart_customer_summary(self) -> DataFrame:
        return customers.mart_customer_summary(self.sequenced_orders)

    @cached_property
    def mart_purchase_cohorts(self) -> DataFrame:
        return customers.mart_purchase_cohorts(self.governed_orders)

    @cached_property
    def mart_executive_scorecard(self) -> DataFrame:
        return performance.mart_executive_scorecard(
            self.fct_sessions, self.mart_customer_summary
        )

    @cached_property
    def mart_conversion_comparisons(self) -> DataFrame:
        return comparisons.mart_conversion_comparisons(self.slim_sessions)

    @cached_property
    def dq_results(self) -> DataFrame:
        checks = quality.build_standard_checks(self.window)
        return quality.dq_results(
            self.named(quality.get_checked_tables(checks)), checks
        )

    @cached_property
    def ordered_funnel(self) -> DataFrame:
        return funnels.ordered_funnel(self.stg_events)

    @cached_property
    def channel_performance(self) -> DataFrame:
        return performance.channel_performance(self.slim_sessions)

    @cached_property
    def device_performance(self) -> DataFrame:
        return performance.device_performance(self.slim_sessions)

    @cached_property
    def user_type_performance(self) -> DataFrame:
        return performance.user_type_performance(self.slim_sessions)

    @cached_property
    def top_products(self) -> DataFrame:
        if self._has("mart_product_performance"):
            return products.top_products(self.mart_product_performance)
        return products.top_products(products.product_sales(self.stg_item_events))

    @cached_property
    def customer_segments(self) -> DataFrame:
        return customers.customer_segments(self.mart_customer_summary)

    @cached_property
    def weekly_trend(self) -> DataFrame:
        return performance.weekly_trend(
            self.mart_weekly_executive, self.governed_orders
        )
