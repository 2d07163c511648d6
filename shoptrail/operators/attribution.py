"""Purchase attribution to session channels and to the pages viewed during a session."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from shoptrail.functions.measures import total
from shoptrail.functions.params import ParamSpec, string_param
from shoptrail.functions.text import fill_not_set, strip_query_and_fragment
from shoptrail.functions.times import HOUR, micros_between
from shoptrail.operators.chains import success_probabilities
from shoptrail.operators.channels import classify_channel
from shoptrail.operators.performance import session_kpis
from shoptrail.operators.sessions import (
    ACQUISITION_AND_DEVICE_COLUMNS,
    SESSION_KEY_COLUMNS,
    enrich_sessions,
    session_order_totals,
    summarize_sessions,
)
from shoptrail.operators.skew import as_of_join, salted_join, add_running_aggregates
from shoptrail.operators.staging import filter_session_events
from shoptrail.sources.scratch import materialize

ORIGIN_PARAMS: ParamSpec = {"source": string_param, "medium": string_param}

DIRECT = "Direct"


def session_channels(events: DataFrame) -> DataFrame:
    """Return sessions with both their own `session_channel` and the user's `acquisition_channel`.

    A session's origin comes from its earliest event with a source. `events` must be staged with `ORIGIN_PARAMS`.
    """
    origin = expr(
        "min(if(source != '', struct(event_ts, source, medium), NULL)) AS origin"
    )
    sessions = enrich_sessions(
        summarize_sessions(events, origin, first_touch=ACQUISITION_AND_DEVICE_COLUMNS)
    )
    fields = {"source": "origin.source", "medium": "origin.medium"}
    classified = classify_channel(sessions, fields=fields, name="session_channel")
    return classified.withColumn(
        "session_channel", nvl2("origin", "session_channel", lit(DIRECT))
    )


def session_source_attribution(
    orders: DataFrame, visits: DataFrame, lookback_hours: int = 720
) -> DataFrame:
    """Attribute each order under three models: first touch, converting session and last non-direct session.

    `visits` is the output of `session_channels`.
    """
    visits = materialize(
        visits.filter(f"has_purchase = 1 OR session_channel != '{DIRECT}'").select(
            *SESSION_KEY_COLUMNS,
            "session_start_ts",
            "has_purchase",
            "acquisition_channel",
            "session_channel",
        )
    )
    non_direct_sessions = visits.filter(col("session_channel") != DIRECT).select(
        "user_pseudo_id", "session_start_ts", "session_key", "session_channel"
    )
    user_orders = orders.select(
        "order_key", *SESSION_KEY_COLUMNS, "order_ts", "order_revenue_usd"
    )
    matched_orders = as_of_join(
        user_orders,
        non_direct_sessions,
        "user_pseudo_id",
        "order_ts",
        "session_start_ts",
    )
    purchase_sessions = visits.filter("has_purchase = 1").select(
        "session_key", "acquisition_channel", "session_channel"
    )
    attributed = when(
        micros_between("match.session_start_ts", "order_ts") <= lookback_hours * HOUR,
        col("match"),
    )
    return salted_join(
        matched_orders, purchase_sessions, ["session_key"], "left"
    ).select(
        "order_key",
        "order_revenue_usd",
        "acquisition_channel",
        "session_channel",
        attributed["session_key"].alias("attributed_session_key"),
        coalesce(attributed["session_channel"], lit(DIRECT)).alias(
            "last_non_direct_channel"
        ),
    )


def markov_channel_attribution(visits: DataFrame) -> DataFrame:
    """Attribute conversions to channels in proportion to their Markov chain removal effects.

    Each user's `session_channels` rows are split into journeys after every purchase. Spark counts the transitions
    between channels. The model needs only those counts, at most one per pair of the ten channels.
    """
    with_previous = add_running_aggregates(
        visits.select(
            *SESSION_KEY_COLUMNS, "session_start_ts", "session_channel", "has_purchase"
        ),
        ["user_pseudo_id"],
        ["session_start_ts", "session_key"],
        latest={"previous": struct("session_channel", "has_purchase")},
    )
    previous_channel = expr(
        "if(previous.has_purchase = 0, previous.session_channel, NULL) AS came_from"
    )
    transition_rows = (
        with_previous.groupBy(previous_channel, "session_channel")
        .agg(count("*").alias("sessions"), F.sum("has_purchase").alias("conversions"))
        .collect()
    )
    channels = sorted({row.session_channel for row in transition_rows})
    # The last matrix row holds the transitions from the start state of a journey.
    channel_index = {channel: index for index, channel in enumerate([*channels, None])}
    transitions = np.zeros((len(channels) + 1, len(channels)))
    conversions = np.zeros(len(channels))
    for row in transition_rows:
        transitions[
            channel_index[row.came_from], channel_index[row.session_channel]
        ] = row.sessions
        conversions[channel_index[row.session_channel]] += row.conversions
    effects = attributed_conversions = [None] * len(channels)
    if conversions.any():
        effects = _removal_effects(transitions[-1], transitions[:-1], conversions)
        attributed_conversions = conversions.sum() * effects / effects.sum()
    columns = {
        "session_channel": pa.array(channels, pa.string()),
        "sessions": transitions.sum(axis=0).astype(np.int64),
        "removal_effect": pa.array(effects, pa.float64()),
        "attributed_conversions": pa.array(attributed_conversions, pa.float64()),
    }
    return visits.sparkSession.createDataFrame(pa.table(columns))


def _conversion_probabilities(
    sessions: np.ndarray, conversions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each channel's probability of leading to a conversion, exactly 0 if no conversion is reachable."""
    can_convert = frontier = conversions > 0
    while frontier.any():
        frontier = transitions[:, frontier].any(axis=1) & ~can_convert
        can_convert = can_convert | frontier
    probabilities = np.zeros(len(sessions))
    system_matrix = (
        np.diag(sessions[can_convert]) - transitions[np.ix_(can_convert, can_convert)]
    )
    probabilities[can_convert] = np.linalg.solve(
        system_matrix, conversions[can_convert]
    )
    return probabilities.clip(0, 1)


def _removal_effects(
    starts: np.ndarray, transitions: np.ndarray, conversions: np.ndarray
) -> np.ndarray:
    """Return, per channel, the fraction of conversions lost if every transition into it ends the journey."""
    sessions = starts + transitions.sum(axis=0)
    probabilities = _conversion_probabilities(sessions, conversions, transitions)
    effects = np.zeros(len(sessions))
    for channel in np.flatnonzero(probabilities):
        keep_mask = np.arange(len(sessions)) != channel
        remaining = (starts * keep_mask) @ _conversion_probabilities(
            sessions, conversions, transitions * keep_mask
        )
        effects[channel] = 1 - remaining / (starts @ probabilities)
    return effects


def landing_page_performance(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute engagement and conversion KPIs per landing page and acquisition channel."""
    is_view = expr("event_name = 'page_view' AND page_location IS NOT NULL")
    first_view = F.min(when(is_view, struct("event_ts", "page_location")))
    landing_page = strip_query_and_fragment(first_view["page_location"]).alias(
        "landing_page"
    )
    sessions = enrich_sessions(
        summarize_sessions(
            events, landing_page, first_touch=ACQUISITION_AND_DEVICE_COLUMNS
        )
    )
    with_orders = session_order_totals(sessions, orders).withColumn(
        "landing_page", fill_not_set("landing_page")
    )
    measures = ("sessions", "engaged_sessions", "purchase_sessions", "revenue_usd")
    kpis = (*measures, "engagement_rate", "session_conversion_rate")
    return session_kpis(with_orders, ["landing_page", "acquisition_channel"], kpis)


def page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from `previous_page` to `page`, up to each session's first purchase.

    A null `previous_page` marks the start of a session, and a null `page` marks the purchase.
    """
    is_purchase = col("event_name") == "purchase"
    steps = filter_session_events(
        events.filter("event_name IN ('page_view', 'purchase')")
    ).select(
        "session_key",
        "event_ts",
        is_purchase.alias("is_purchase"),
        when(~is_purchase, strip_query_and_fragment("page_location")).alias("page"),
    )
    with_previous = add_running_aggregates(
        steps,
        ["session_key"],
        ["event_ts", "is_purchase", "page"],
        sums={"purchases_before": col("is_purchase").cast("int")},
        latest={"previous": expr("nvl2(page, struct(event_ts, page), NULL)")},
    )
    return (
        with_previous.filter(
            "purchases_before = 0 AND (is_purchase OR page IS NOT NULL)"
        )
        .filter("NOT previous <=> struct(event_ts, page)")
        .groupBy(col("previous.page").alias("previous_page"), "page")
        .agg(count("*").alias("moves"))
    )


def page_purchase_probability(events: DataFrame) -> DataFrame:
    """Estimate the probability of reaching a purchase from each page, given the observed page transitions."""
    transitions = materialize(page_transitions(events))
    # Each page view has exactly one incoming transition. A purchase counts as a success for the preceding page.
    states = (
        transitions.groupBy(coalesce("page", "previous_page").alias("state"))
        .agg(
            total(when(isnotnull("page"), col("moves"))).alias("visits"),
            total(when(isnull("page"), col("moves"))).alias("successes"),
        )
        .filter("state IS NOT NULL")
    )
    state_transitions = transitions.dropna().selectExpr(
        "previous_page AS state", "page AS next_state", "moves"
    )
    return states.join(
        success_probabilities(states, state_transitions), "state"
    ).selectExpr(
        "state AS page", "visits AS page_views", "probability AS purchase_probability"
    )
