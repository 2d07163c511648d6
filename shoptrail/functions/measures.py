"""KPI definitions for every measure and rate reported on the session fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

SESSION_MEASURES = {
    "min_session_date": "min(session_date)",
    "max_session_date": "max(session_date)",
    "sessions": "count(*)",
    "users": "count(DISTINCT user_pseudo_id)",
    "engaged_sessions": "sum(is_engaged_session)",
    "product_view_sessions": "sum(has_product_view)",
    "add_to_cart_sessions": "sum(has_add_to_cart)",
    "checkout_sessions": "sum(has_begin_checkout)",
    "purchase_sessions": "sum(has_purchase)",
    "abandoned_cart_sessions": "sum(has_add_to_cart * (1 - has_purchase))",
    "cart_and_purchase_sessions": "sum(has_add_to_cart * has_purchase)",
    "checkout_and_purchase_sessions": "sum(has_begin_checkout * has_purchase)",
    "transactions": "sum(transaction_count)",
    "revenue_usd": "sum(session_revenue_usd)",
    "events": "sum(event_count)",
    "page_views": "sum(page_view_count)",
    "engagement_time_seconds": "sum(engagement_time_seconds)",
}

# Numerator and denominator of each rate. A rate is always a ratio of totals, never a mean of rates.
SESSION_RATES = {
    "engagement_rate": ("engaged_sessions", "sessions"),
    "product_view_rate": ("product_view_sessions", "sessions"),
    "add_to_cart_rate": ("add_to_cart_sessions", "product_view_sessions"),
    "cart_abandonment_rate": ("abandoned_cart_sessions", "add_to_cart_sessions"),
    "checkout_completion_rate": ("checkout_and_purchase_sessions", "checkout_sessions"),
    "session_conversion_rate": ("purchase_sessions", "sessions"),
    "average_order_value_usd": ("revenue_usd", "transactions"),
    "revenue_per_session_usd": ("revenue_usd", "sessions"),
    "avg_engagement_seconds_per_session": ("engagement_time_seconds", "sessions"),
}


def session_measure(name: str) -> Column:
    return expr(f"{SESSION_MEASURES[name]} AS {name}")


def session_rate(name: str) -> Column:
    """Compute the named rate from its two aggregated measure columns. Return null if the denominator is zero."""
    numerator, denominator = SESSION_RATES[name]
    return expr(f"try_divide({numerator}, {denominator}) AS {name}")


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def relative_change(value: Column, previous: Column) -> Column:
    return try_divide(value - previous, previous)
