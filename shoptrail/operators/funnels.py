"""Ordered funnels: a stage is reached by the earliest matching event at or after the previous stage.

Each matching event becomes a marker, a (timestamp, stage index) pair. Scanning a key's markers in order gives its
funnel path. Bot sessions are too large to collect in one group, so markers are first collected into 100 ms buckets,
then into 15-minute buckets, and each bucket is pruned to the few markers that a path through it could use. Every
array is therefore bounded by the distinct timestamps it can hold, and the whole funnel needs one scan and no join.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    lag,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from shoptrail.functions.times import MINUTE, SECOND, micros_between
from shoptrail.operators.skew import lower_median
from shoptrail.operators.staging import filter_session_events
from shoptrail.sources.scratch import empty_table, materialize


@dataclass(frozen=True)
class FunnelStage:
    """A funnel stage: its triggering event, its label in reports and the stem of its column names."""

    event_name: str
    label: str
    stem: str

    @property
    def time_column(self) -> str:
        return f"{self.stem}_ts"


PURCHASE_FUNNEL = (
    FunnelStage("view_item", "Product View", "view"),
    FunnelStage("add_to_cart", "Add to Cart", "cart"),
    FunnelStage("begin_checkout", "Begin Checkout", "checkout"),
    FunnelStage("purchase", "Purchase", "purchase"),
)

# Bucket sizes, in microseconds, for successive rounds of marker aggregation. Each must evenly divide the next.
_TIME_BUCKET_MICROS = (SECOND // 10, 15 * MINUTE)

# Maximum number of funnel definitions evaluated in one pass over the events.
FUNNELS_PER_PASS = 256

_EMPTY_MARKERS_SQL = "CAST(array() AS ARRAY<STRUCT<at BIGINT, stage INT>>)"

# Marker arrays up to this size are not worth pruning.
_SHORT_LIST_THRESHOLD = 16


def _match_stages_sql(markers_sql: str, first_stage_sql: str) -> str:
    """Build SQL that selects the markers matching consecutive stages, starting from `first_stage_sql`.

    Markers with the same timestamp sort by stage, so simultaneous events count as being in order.
    """
    return f"""
        aggregate(sort_array({markers_sql}), {_EMPTY_MARKERS_SQL},
                  (path, mark) -> if(mark.stage = {first_stage_sql} + size(path), array_append(path, mark), path))"""


def _match_route_sql(route_sql: str) -> str:
    """Build SQL that selects the `marks` matching the array `route_sql`, which may reorder or repeat stages."""
    match_condition = "mark.stage = wanted AND (size(path) = 0 OR mark.at >= try_element_at(path, -1).at)"
    merge_sql = f"(path, wanted) -> array_append(path, array_min(filter(marks, mark -> {match_condition})))"
    return f"array_compact(aggregate({route_sql}, {_EMPTY_MARKERS_SQL}, {merge_sql}))"


# One path through a marker array per possible starting stage. For n stages, they use at most n(n + 1) / 2 markers.
_ALL_STAGE_MATCHES_SQL = f"transform(array_distinct(marks.stage), awaited -> {_match_stages_sql('marks', 'awaited')})"


def stage_events(events: DataFrame, stages: Sequence[FunnelStage]) -> DataFrame:
    """Return one row per event and matching funnel stage, with the zero-based stage index in `stage`."""
    event_names = [stage.event_name for stage in stages]
    matching_stages = when(lit(False), None)
    for name in dict.fromkeys(event_names):
        indexes = [
            index
            for index, stage_event in enumerate(event_names)
            if stage_event == name
        ]
        matching_stages = matching_stages.when(col("event_name") == name, lit(indexes))
    return events.filter(col("event_name").isin(event_names)).withColumn(
        "stage", explode(matching_stages)
    )


def collect_stage_markers(
    staged: DataFrame, keys: Sequence[str], paths_sql: str = _ALL_STAGE_MATCHES_SQL
) -> DataFrame:
    """Collect `stage_events` rows into a `marks` array per key, pruning buckets to the markers `paths_sql` uses."""
    event_micros = unix_micros("event_ts")
    prune_sql = f"if(size(marks) <= {_SHORT_LIST_THRESHOLD}, marks, array_distinct(flatten({paths_sql})))"
    buckets = [
        floor(event_micros / size).alias(f"span_{size}")
        for size in reversed(_TIME_BUCKET_MICROS)
    ]
    markers = staged.groupBy(*keys, *buckets).agg(
        collect_set(struct(event_micros.alias("at"), "stage")).alias("marks")
    )
    for _ in _TIME_BUCKET_MICROS:
        regrouped = markers.withColumn("marks", expr(prune_sql)).groupBy(
            markers.columns[:-2]
        )
        markers = regrouped.agg(flatten(collect_list("marks")).alias("marks"))
    return markers


def compute_stage_times(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return, for each key that enters the funnel, a `times` array with the epoch microseconds of each stage reached."""
    entrants = collect_stage_markers(staged, keys).filter(
        "array_contains(marks.stage, 0)"
    )
    return entrants.selectExpr(*keys, f"{_match_stages_sql('marks', '0')}.at AS times")


def time_columns(stages: Sequence[FunnelStage]) -> list[Column]:
    """Expand the `times` array into one timestamp column per stage, null for stages not reached."""
    return [
        timestamp_micros(get("times", index)).alias(stage.time_column)
        for index, stage in enumerate(stages)
    ]


def funnel_paths(
    events: DataFrame, stages: Sequence[FunnelStage] = PURCHASE_FUNNEL
) -> DataFrame:
    """Return the timestamp of each stage reached, for every session that enters the funnel."""
    staged = stage_events(filter_session_events(events), stages)
    return compute_stage_times(staged, ["session_key"]).select(
        "session_key", *time_columns(stages)
    )


def _with_step_metrics(counts: DataFrame, previous: Column) -> DataFrame:
    dropoff = previous - col("sessions")
    return counts.withColumns(
        {
            "step_dropoff_sessions": dropoff,
            "step_conversion_rate": try_divide("sessions", previous),
            "step_dropoff_rate": try_divide(dropoff, previous),
        }
    )


def ordered_funnel(
    events: DataFrame, stages: Sequence[FunnelStage] = PURCHASE_FUNNEL
) -> DataFrame:
    """Return one row per stage with its session count and the drop-off from the previous stage."""
    stage_totals = funnel_paths(events, stages).agg(
        array(*(count(stage.time_column) for stage in stages)).alias("reached")
    )
    counts = stage_totals.select(
        "reached", posexplode("reached").alias("index", "sessions")
    )
    return _with_step_metrics(counts, get("reached", col("index") - 1)).select(
        (col("index") + 1).cast("long").alias("stage_order"),
        get(lit([stage.label for stage in stages]), "index").alias("stage"),
        "sessions",
        "step_dropoff_sessions",
        "step_conversion_rate",
        "step_dropoff_rate",
    )


def _funnel_exit_counts(
    events: DataFrame, funnels: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Count sessions by funnel and last `stage` reached.

    Markers here identify event names, so each event is collected once, however many funnels and stages it matches.
    """
    event_names = sorted(
        {name for stages in funnels.values() for name in stages} - {None}
    )
    routes = [
        tuple(-1 if name is None else event_names.index(name) for name in stages)
        for stages in funnels.values()
    ]

    def map_routes_sql(routes: Iterable[Sequence[int]], body_sql: str) -> str:
        route_arrays = ", ".join(
            f"array({', '.join(map(str, route))})" for route in routes
        )
        return f"transform(array({route_arrays}), route -> {body_sql})"

    suffixes = sorted(
        {route[start:] for route in routes for start in range(len(route))}
    )
    staged = stage_events(
        filter_session_events(events),
        [FunnelStage(name, name, name) for name in event_names],
    )
    sessions = collect_stage_markers(
        staged, ["session_key"], map_routes_sql(suffixes, _match_route_sql("route"))
    )
    last_stages_sql = map_routes_sql(routes, f"size({_match_route_sql('route')}) - 1")
    exits = (
        sessions.selectExpr(f"posexplode({last_stages_sql}) AS (funnel, stage)")
        .groupBy("funnel", "stage")
        .count()
    )
    return exits.select(get(lit(list(funnels)), "funnel"), "stage", "count")


def custom_funnels(events: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute stage counts and drop-off for every funnel in `specs`, scanning the events once per batch of funnels."""
    stages = specs.select(
        "funnel_name", posexplode("stages").alias("stage", "event_name")
    )
    definitions = (
        specs.filter("size(stages) > 0")
        .select("funnel_name", "stages")
        .toLocalIterator()
    )
    exit_counts = empty_table(
        specs.sparkSession, "funnel_name STRING, stage INT, ended_here BIGINT"
    )
    while batch := dict(islice(definitions, FUNNELS_PER_PASS)):
        exit_counts = exit_counts.union(_funnel_exit_counts(events, batch))
    stage_window = Window.partitionBy("funnel_name").orderBy("stage")
    remaining_window = stage_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    counts = stages.join(exit_counts, ["funnel_name", "stage"], "left").withColumn(
        "sessions", coalesce(F.sum("ended_here").over(remaining_window), lit(0))
    )
    return _with_step_metrics(counts, lag("sessions").over(stage_window)).selectExpr(
        "funnel_name",
        "bigint(stage + 1) AS stage_order",
        "event_name",
        "sessions",
        "step_dropoff_sessions",
        "step_conversion_rate",
    )


def cross_session_funnel(
    events: DataFrame, stages: Sequence[FunnelStage] = PURCHASE_FUNNEL
) -> DataFrame:
    """Compute each user's funnel path across all their events, and the most stages reached in a single session."""
    # Each event is evaluated once at user level (null scope) and once at session level.
    scopes = expr("explode(array_distinct(array(NULL, session_key)))")
    staged = stage_events(
        events.filter("user_pseudo_id IS NOT NULL"), stages
    ).withColumn("scope", scopes)
    users = (
        compute_stage_times(staged, ["user_pseudo_id", "scope"])
        .groupBy("user_pseudo_id")
        .agg(
            expr("max(if(scope IS NULL, times, NULL)) AS times"),
            expr("max(if(scope IS NULL, 0L, size(times))) AS best_session_stages"),
        )
    )
    stages_reached = F.size("times").cast("long").alias("stages_reached")
    return users.select(
        "user_pseudo_id", *time_columns(stages), stages_reached, "best_session_stages"
    )


def funnel_by_segment(
    paths: DataFrame,
    sessions: DataFrame,
    dimensions: Sequence[str] = ("acquisition_channel", "device_category"),
    stages: Sequence[FunnelStage] = PURCHASE_FUNNEL,
) -> DataFrame:
    """Compute each segment's stage counts, step with the highest drop-off rate and median time to convert."""
    first, last = stages[0], stages[-1]
    median_column = f"median_seconds_to_{last.stem}"
    count_columns = {stage: f"{stage.stem}_sessions" for stage in stages}
    histogram = materialize(
        paths.join(sessions.select("session_key", *dimensions), "session_key")
        .groupBy(
            *dimensions,
            (micros_between(first.time_column, last.time_column) / SECOND).alias(
                median_column
            ),
        )
        .agg(
            *(count(stage.time_column).alias(count_columns[stage]) for stage in stages)
        )
    )
    counts = histogram.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in count_columns.values())
    )
    # Null rates sort lowest, and the negated index breaks ties in favor of the earlier step.
    steps = [
        struct(
            try_divide(
                col(count_columns[before]) - col(count_columns[after]),
                count_columns[before],
            ).alias("rate"),
            lit(-index).alias("precedence"),
            lit(after.label).alias("label"),
        )
        for index, (before, after) in enumerate(pairwise(stages))
    ]
    weakest_step = array_max(array(*steps))
    summary = counts.withColumns(
        {
            "weakest_step": weakest_step["label"],
            "weakest_dropoff_rate": weakest_step["rate"],
        }
    )
    return summary.join(
        lower_median(histogram, dimensions, median_column, count_columns[last]),
        list(dimensions),
        "left",
    )
