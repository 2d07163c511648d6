"""Product reports built from item events, with purchase lines deduplicated first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.keys import order_key
from shoptrail.functions.measures import total
from shoptrail.functions.text import null_if_not_set, fill_not_set, normalize_whitespace

PRODUCT_COLUMNS = (
    "item_id",
    "item_name",
    "item_brand",
    "item_category",
    "item_category2",
)

# Map each event name to the output columns for its row, distinct session and distinct user counts.
_EVENT_COUNT_COLUMNS = {
    "view_item": "product_view_events",
    "add_to_cart": "add_to_cart_events",
    "purchase": "purchase_item_events",
}
_SESSION_COUNT_COLUMNS = {
    "view_item": "product_view_sessions",
    "add_to_cart": "add_to_cart_sessions",
    "purchase": "purchase_sessions",
}
USER_COUNT_COLUMNS = {
    "view_item": "product_view_users",
    "add_to_cart": "add_to_cart_users",
    "purchase": "purchasing_users",
}

_SALES_COLUMNS = ("units_purchased", "item_revenue_usd")


def purchase_lines(items: DataFrame) -> DataFrame:
    """Deduplicate purchases by order and item offset, keeping the earliest record and the max quantity and revenue.

    Lines are keyed by offset rather than item id because an order can contain the same product twice.
    Purchases without a session are kept, and all those with a null order key are treated as one order.
    """
    earliest = F.min(
        struct(
            "event_ts", "user_pseudo_id", "session_key", *PRODUCT_COLUMNS, "event_date"
        )
    )
    return (
        items.filter("event_name = 'purchase'")
        .groupBy("event_name", order_key().alias("order_key"), "item_offset")
        .agg(
            earliest.alias("earliest"),
            F.max("quantity").alias("quantity"),
            F.max("item_revenue_in_usd").alias("item_revenue_in_usd"),
        )
        .select("*", "earliest.*")
        .drop("earliest")
    )


def deduplicate_item_purchases(items: DataFrame) -> DataFrame:
    """Deduplicate purchases with `purchase_lines`. Other item events pass through without a shuffle."""
    event_cols = (
        "event_date",
        "event_ts",
        "event_name",
        "user_pseudo_id",
        "session_key",
    )
    non_purchases = items.filter("NOT event_name <=> 'purchase'").select(
        *event_cols,
        order_key().alias("order_key"),
        "item_offset",
        *PRODUCT_COLUMNS,
        "quantity",
        "item_revenue_in_usd",
    )
    return non_purchases.unionByName(purchase_lines(items))


def fill_missing_product_fields(deduplicated_items: DataFrame) -> DataFrame:
    """Fill missing product fields with a placeholder so that null and empty values group together."""
    return deduplicated_items.withColumns(
        {name: fill_not_set(name) for name in PRODUCT_COLUMNS}
    )


def filter_shopping_events(deduplicated_items: DataFrame) -> DataFrame:
    """Filter to view, add-to-cart and purchase events, and fill missing product fields."""
    return fill_missing_product_fields(
        deduplicated_items.filter(col("event_name").isin(*USER_COUNT_COLUMNS))
    )


def _aggregate_by_session(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return items.groupBy(*group_cols, "user_pseudo_id", "session_key").agg(
        *(
            expr(f"count_if(event_name = '{event}') AS {name}")
            for event, name in _EVENT_COUNT_COLUMNS.items()
        ),
        expr("sum(if(event_name = 'purchase', quantity, NULL)) AS units_purchased"),
        expr(
            "sum(if(event_name = 'purchase', item_revenue_in_usd, NULL)) AS item_revenue_usd"
        ),
    )


def _roll_up_activity(per_session: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate by user and then by group to get exact distinct session and user counts.

    Each session belongs to one user, so no DISTINCT is needed. Six distinct aggregates would make Spark
    expand each row into 7.
    """
    per_user = per_session.groupBy(*group_cols, "user_pseudo_id").agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in (*_EVENT_COUNT_COLUMNS.values(), *_SALES_COLUMNS)
        ),
        *(
            expr(
                f"count_if({_EVENT_COUNT_COLUMNS[event]} > 0 AND session_key IS NOT NULL) AS {name}"
            )
            for event, name in _SESSION_COUNT_COLUMNS.items()
        ),
    )
    return per_user.groupBy(*group_cols).agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in (
                *_EVENT_COUNT_COLUMNS.values(),
                *_SESSION_COUNT_COLUMNS.values(),
            )
        ),
        *(
            expr(
                f"count_if({_EVENT_COUNT_COLUMNS[event]} > 0 AND user_pseudo_id IS NOT NULL) AS {name}"
            )
            for event, name in USER_COUNT_COLUMNS.items()
        ),
        *(total(name).alias(name) for name in _SALES_COLUMNS),
    )


def mart_product_performance(deduplicated_items: DataFrame) -> DataFrame:
    """Aggregate event, session and user counts, sales and conversion rates by day and product."""
    grain = ("event_date", *PRODUCT_COLUMNS)
    return _roll_up_activity(
        _aggregate_by_session(fill_missing_product_fields(deduplicated_items), grain),
        grain,
    ).withColumns(
        {
            "view_to_cart_rate": try_divide(
                "add_to_cart_sessions", "product_view_sessions"
            ),
            "view_to_purchase_rate": try_divide(
                "purchase_sessions", "product_view_sessions"
            ),
            "cart_to_purchase_rate": try_divide(
                "purchase_sessions", "add_to_cart_sessions"
            ),
            "revenue_per_purchasing_session_usd": try_divide(
                "item_revenue_usd", "purchase_sessions"
            ),
        }
    )


def category_performance(deduplicated_items: DataFrame) -> DataFrame:
    """Roll up activity and sales by subcategory, by category and overall. Nulls mark subtotal and grand total rows."""
    grain = ("item_category", "item_category2")
    rollup_expr = (
        "stack(3, item_category, item_category2, item_category, NULL, NULL, NULL)"
    )
    shopping_events = filter_shopping_events(deduplicated_items)
    expanded_events = shopping_events.select(
        expr(rollup_expr).alias(*grain), *shopping_events.drop(*grain).columns
    )
    activity = _roll_up_activity(_aggregate_by_session(expanded_events, grain), grain)
    return activity.select(
        *grain, *_SESSION_COUNT_COLUMNS.values(), "purchasing_users", *_SALES_COLUMNS
    )


def product_sales(items: DataFrame) -> DataFrame:
    """Return the product mart's rows with only the sales metrics. Only purchases need a session lookup."""
    grain = ("event_date", *PRODUCT_COLUMNS)
    non_purchases = items.filter("NOT event_name <=> 'purchase'").select(*grain)
    all_items = fill_missing_product_fields(
        purchase_lines(items).unionByName(non_purchases, allowMissingColumns=True)
    )
    return all_items.groupBy(*grain).agg(
        count_distinct("session_key").alias("purchase_sessions"),
        total("quantity").alias("units_purchased"),
        total("item_revenue_in_usd").alias("item_revenue_usd"),
    )


def top_products(products: DataFrame, n: int = 25) -> DataFrame:
    """Return the top `n` products by revenue, grouped by normalized name, with each product's latest category.

    `products` is either the product mart or the output of `product_sales`.
    """
    latest = F.max(
        struct("event_date", normalize_whitespace("item_category").alias("category"))
    )
    return (
        products.groupBy(normalize_whitespace("item_name").alias("item_name"))
        .agg(
            latest["category"].alias("item_category"),
            *(
                F.sum(name).alias(name)
                for name in ("purchase_sessions", *_SALES_COLUMNS)
            ),
        )
        .filter("item_name != '' AND item_revenue_usd > 0")
        .orderBy(desc("item_revenue_usd"), "item_name")
        .limit(n)
    )


def item_identifier_continuity(deduplicated_items: DataFrame) -> DataFrame:
    """Measure the overlap between viewed and purchased item ids for each product name.

    View-to-purchase rates by item id are not meaningful when the ids differ.
    """
    per_id = (
        deduplicated_items.filter("event_name IN ('view_item', 'purchase')")
        .groupBy(
            normalize_whitespace("item_name").alias("item_name"),
            null_if_not_set("item_id").alias("item_id"),
        )
        .agg(
            expr("any(event_name = 'view_item') AS viewed"),
            expr("count_if(event_name = 'purchase') AS lines"),
        )
    )
    is_viewed = col("viewed") & isnotnull("item_id")
    is_purchased = (col("lines") > 0) & isnotnull("item_id")
    return (
        per_id.filter(null_if_not_set("item_name").isNotNull())
        .groupBy("item_name")
        .agg(
            count_if(is_viewed).alias("viewed_ids"),
            count_if(is_purchased).alias("purchased_ids"),
            count_if(is_viewed & is_purchased).alias("shared_ids"),
            F.sum("lines").alias("purchase_lines"),
            total(when(is_viewed, col("lines"))).alias("linked_purchase_lines"),
        )
        .withColumn(
            "continuity_rate", try_divide("linked_purchase_lines", "purchase_lines")
        )
    )
