"""Flatten the nested event export into typed rows. Nothing here shuffles, and all of it works on streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, timestamp_micros

from shoptrail.functions.keys import session_key
from shoptrail.functions.params import (
    ParamSpec,
    int_or_digits_param,
    int_param,
    string_param,
)
from shoptrail.functions.text import null_if_not_set
from shoptrail.functions.times import parse_shard_date
from shoptrail.functions.tuning import prevent_filter_pushdown, isolate_codegen
from shoptrail.window import DEFAULT_WINDOW, DateWindow

STANDARD_PARAMS: ParamSpec = {
    "ga_session_id": int_param,
    "ga_session_number": int_param,
    "session_engaged": int_or_digits_param,
    "engagement_time_msec": int_param,
    "page_location": string_param,
    "page_referrer": string_param,
}

ITEM_FIELDS = (
    "item_id",
    "item_name",
    "item_brand",
    "item_variant",
    "item_category",
    *(f"item_category{level}" for level in range(2, 6)),
    "price_in_usd",
    "price",
    "quantity",
    "item_revenue_in_usd",
    "item_revenue",
)


def extract_params(raw: DataFrame, spec: ParamSpec = STANDARD_PARAMS) -> DataFrame:
    """Add one typed column for each parameter that `spec` names."""
    return raw.withColumns({key: lookup(key) for key, lookup in spec.items()})


def _add_common_columns(raw: DataFrame, spec: ParamSpec) -> DataFrame:
    """Add what events and their items have in common: times, session and transaction."""
    return extract_params(raw, spec).withColumns(
        {
            "event_date": isolate_codegen(parse_shard_date("event_date")),
            "event_ts": timestamp_micros("event_timestamp"),
            "transaction_id": null_if_not_set("ecommerce.transaction_id"),
            "session_key": session_key(),
        }
    )


def flatten_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One flat row per event, whatever its date, followed by the input columns named in `keep`."""
    return _add_common_columns(raw, STANDARD_PARAMS).selectExpr(
        "event_date",
        "event_ts",
        "event_name",
        "event_previous_timestamp",
        "event_bundle_sequence_id",
        "user_pseudo_id",
        "ga_session_id",
        "session_key",
        "ga_session_number",
        "session_engaged",
        "engagement_time_msec",
        "page_location",
        "page_referrer",
        "platform",
        "device.category AS device_category",
        "device.operating_system",
        "device.web_info.browser",
        "geo.country",
        "geo.region",
        "traffic_source.source AS acquisition_source",
        "traffic_source.medium AS acquisition_medium",
        "traffic_source.name AS acquisition_campaign",
        "transaction_id",
        "ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd",
        "ecommerce.refund_value_in_usd AS refund_value_usd",
        "ecommerce.total_item_quantity",
        "ecommerce.unique_items",
        # Measuring one field of the items leaves the other thirteen unread.
        "bigint(array_size(items.quantity)) AS items_in_event",
        *keep,
    )


def stg_events(
    raw: DataFrame,
    window: DateWindow = DEFAULT_WINDOW,
    extra_params: ParamSpec | None = None,
) -> DataFrame:
    """The flat events of a date window, with a further column for each of `extra_params`.

    Repeated events and events without a user or session stay, so that the audit can count them.
    """
    extra_params = extra_params or {}
    return flatten_events(
        extract_params(raw.filter(window.contains_shard()), extra_params),
        list(extra_params),
    )


def stg_item_events(raw: DataFrame, window: DateWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per event of the window and position in its item list. A missing quantity counts as 1."""
    context = (
        "event_date",
        "event_ts",
        "event_name",
        "user_pseudo_id",
        "session_key",
        "transaction_id",
    )
    with_items = raw.filter(
        window.contains_shard() & (array_size("items.quantity") > 0)
    )
    # Exploding the items themselves would read all their fields. As separate lists, unused ones are pruned.
    lists = _add_common_columns(with_items, {"ga_session_id": int_param}).selectExpr(
        *context, *(f"items.{field}" for field in ITEM_FIELDS)
    )
    items = lists.selectExpr(
        "*", "posexplode(quantity) AS (item_offset, _)"
    ).selectExpr(
        *context,
        "bigint(item_offset)",
        *(f"{field}[item_offset] AS {field}" for field in ITEM_FIELDS),
    )
    return items.fillna(1, ["quantity"])


def filter_session_events(
    events: DataFrame, identifier: str = "session_key"
) -> DataFrame:
    """The staged events that have a session, told by their `session_key` or their `ga_session_id`."""
    looked_up = events.filter("user_pseudo_id IS NOT NULL").withColumn(
        identifier, prevent_filter_pushdown(identifier)
    )
    return looked_up.filter(col(identifier).isNotNull())
