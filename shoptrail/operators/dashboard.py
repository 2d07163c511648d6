"""Dashboard metrics: KPI cards, chart series, trends, shares, drill-downs and saved filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    grouping,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from shoptrail.functions.measures import (
    SESSION_RATES,
    relative_change,
    session_measure,
    session_rate,
    total,
)
from shoptrail.operators.performance import HEADLINE_KPIS, session_kpis
from shoptrail.operators.products import USER_COUNT_COLUMNS, filter_shopping_events
from shoptrail.operators.skew import fits_broadcast, lookup_join
from shoptrail.window import DEFAULT_WINDOW, DateWindow

DRILL_DIMENSIONS = (
    "week_start",
    "acquisition_channel",
    "device_category",
    "country",
    "user_type",
)

TREND_MEASURES = ("sessions", "purchase_sessions", "revenue_usd")

# Maps each session column to the saved filter column that lists its allowed values.
_SESSION_FILTERS = {
    "acquisition_channel": "channels",
    "device_category": "devices",
    "country": "countries",
    "user_type": "user_types",
}

_WEEKLY_CHANGES = {
    "revenue_change": "revenue_usd",
    "transactions_change": "transactions",
    "conversion_change": "session_conversion_rate",
    "average_order_value_change": "average_order_value_usd",
    "sessions_change": "sessions",
}


@dataclass(frozen=True)
class Chart:
    """A chart of one snapshot. Points are sorted by the `order` column if set, otherwise by descending value."""

    sheet: str
    snapshot: str
    label: str
    value: str
    order: str | None = None


CHARTS = (
    Chart(
        "Weekly Revenue",
        "weekly_trend",
        "week_start",
        "revenue_usd",
        order="week_start",
    ),
    Chart(
        "Weekly Conversion",
        "weekly_trend",
        "week_start",
        "session_conversion_rate",
        order="week_start",
    ),
    Chart(
        "Conversion Funnel", "ordered_funnel", "stage", "sessions", order="stage_order"
    ),
    Chart(
        "Channel Performance",
        "channel_performance",
        "acquisition_channel",
        "revenue_usd",
    ),
    Chart("Customer Segment", "user_type_performance", "user_type", "revenue_usd"),
)

CHARTED_SNAPSHOTS = tuple(dict.fromkeys(chart.snapshot for chart in CHARTS))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def kpi_cards(scorecard: DataFrame) -> DataFrame:
    """Return one row with revenue, sessions, conversion rate and average order value."""
    return scorecard.agg(
        *_sum_columns("revenue_usd", "sessions", "purchase_sessions", "transactions")
    ).select(
        "revenue_usd",
        "sessions",
        session_rate("session_conversion_rate"),
        session_rate("average_order_value_usd"),
    )


def dashboard_series(
    snapshots: Mapping[str, DataFrame], charts: Sequence[Chart] = CHARTS
) -> DataFrame:
    """Return the data points of all charts, numbered within each chart.

    The windows are unpartitioned, but a snapshot has only one row per week, stage or segment.
    """

    def build_series(chart: Chart) -> DataFrame:
        point_window = Window.orderBy(chart.order or desc(chart.value), chart.label)
        return snapshots[chart.snapshot].select(
            lit(chart.sheet).alias("sheet"),
            row_number().over(point_window).cast("long").alias("point_position"),
            col(chart.label).cast("string").alias("point_label"),
            col(chart.value).cast("double").alias("point_value"),
        )

    return reduce(DataFrame.unionByName, map(build_series, charts))


def kpi_weekly_change(weekly: DataFrame) -> DataFrame:
    """Compute each headline KPI's fractional change from the previous week that has sessions."""
    by_week = Window.orderBy("week_start")
    return weekly.select(
        "week_start",
        *(
            relative_change(col(kpi), lag(kpi).over(by_week)).alias(name)
            for name, kpi in _WEEKLY_CHANGES.items()
        ),
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """Compute daily revenue and conversion rate, with rolling values over seven calendar days.

    `daily` is the daily mart, or any other table with `session_date` and the `TREND_MEASURES`.
    """
    # The window is unpartitioned, but its input has only one row per day.
    rolling_window = Window.orderBy(unix_date("session_date")).rangeBetween(-6, 0)
    rolling_conversion = F.sum("purchase_sessions").over(rolling_window) / F.sum(
        "sessions"
    ).over(rolling_window)
    daily_totals = daily.groupBy("session_date").agg(*_sum_columns(*TREND_MEASURES))
    return daily_totals.select(
        "*",
        session_rate("session_conversion_rate"),
        avg("revenue_usd").over(rolling_window).alias("revenue_seven_day_average"),
        rolling_conversion.alias("conversion_seven_day_rate"),
    )


def segment_shares(
    sessions: DataFrame,
    customers: DataFrame,
    session_breakdowns: Sequence[str] = (
        "user_type",
        "acquisition_channel",
        "device_category",
    ),
) -> DataFrame:
    """Compute each segment's share of sessions or purchasers, orders and revenue within its breakdown."""

    def aggregate_segments(
        df: DataFrame, breakdowns: Sequence[str], revenue_column: str
    ) -> DataFrame:
        return (
            df.unpivot(
                ["transaction_count", revenue_column],
                list(breakdowns),
                "breakdown",
                "segment",
            )
            .groupBy("breakdown", "segment")
            .agg(
                count("*").alias("members"),
                F.sum("transaction_count").alias("transactions"),
                F.sum(revenue_column).alias("revenue_usd"),
            )
        )

    def compute_share(measure: str) -> Column:
        return try_divide(measure, F.sum(measure).over(Window.partitionBy("breakdown")))

    totals = aggregate_segments(
        sessions, session_breakdowns, "session_revenue_usd"
    ).unionByName(
        aggregate_segments(customers, ["customer_segment"], "observed_revenue_usd")
    )
    return totals.withColumns(
        {
            "member_share": compute_share("members"),
            "transaction_share": compute_share("transactions"),
            "revenue_share": compute_share("revenue_usd"),
        }
    )


def kpi_cube(
    sessions: DataFrame, dimensions: Sequence[str] = DRILL_DIMENSIONS
) -> DataFrame:
    """Compute the headline KPIs, with exact user counts, for every subset of `dimensions`. Null means all values.

    A plain cube would shuffle each user once per grouping set. Instead, the per-user aggregates are repartitioned
    by user once, and the grouping sets are expanded and deduplicated within each partition.
    """
    measures = ("sessions", "purchase_sessions", "transactions", "revenue_usd")
    user_totals = session_kpis(
        sessions, ["user_pseudo_id", *dimensions], measures
    ).repartition("user_pseudo_id")
    expanded = user_totals.withColumn(
        "subset", expr(f"explode(sequence(0, {2 ** len(dimensions) - 1}))")
    )
    masked = expanded.withColumns(
        {
            name: expr(f"if(getbit(subset, {bit}) = 1, {name}, NULL)")
            for bit, name in enumerate(dimensions)
        }
    )
    return (
        masked.groupBy("user_pseudo_id", "subset", *dimensions)
        .agg(*_sum_columns(*measures))
        .groupBy("subset", *dimensions)
        .agg(count("*").alias("users"), *_sum_columns(*measures))
        .select(
            "*",
            session_rate("session_conversion_rate"),
            session_rate("average_order_value_usd"),
        )
        .select(*dimensions, *HEADLINE_KPIS)
    )


class _FilterBitmask:
    """Encodes saved filters as bits in 64-bit words, to avoid duplicating a row for every filter it matches."""

    def __init__(self, filters: DataFrame, window: DateWindow) -> None:
        numbered = filters.coalesce(1).withColumn(
            "number", row_number().over(Window.orderBy("filter_id")) - 1
        )
        self.bits = numbered.selectExpr(
            "*", "number DIV 64 AS word", "shiftleft(1L, number % 64) AS bit"
        )
        self.window, self.fits = window, fits_broadcast(self.bits)

    def applied(
        self, df: DataFrame, date_column: str, filter_columns: Mapping[str, str]
    ) -> DataFrame:
        """Return each row once per `word` in which it matches a filter, with the bitmask of matches in `passed`.

        A null date bound or an empty list of allowed values imposes no restriction.
        """
        filter_days = self.bits.withColumn(
            date_column, explode(self.window.calendar())
        ).filter(
            f"({date_column} < start_date OR {date_column} > end_date) IS NOT TRUE"
        )
        wildcard_masks = (
            expr(f"bit_or(if(size({values}) > 0, 0, bit)) AS any_{values}")
            for values in filter_columns.values()
        )
        date_masks = filter_days.groupBy("word", date_column).agg(
            bit_or("bit").alias("passed"), *wildcard_masks
        )
        df = lookup_join(df, date_masks, [date_column])
        for column, values in filter_columns.items():
            allowed_values = self.bits.withColumn(column, explode(values))
            value_masks = allowed_values.groupBy("word", column).agg(
                bit_or("bit").alias("listed")
            )
            df = lookup_join(df, value_masks, ["word", column], "left", self.fits)
            df = df.withColumn(
                "passed", expr(f"passed & (any_{values} | zeroifnull(listed))")
            ).drop("listed")
        return df.filter("passed != 0")

    def per_filter(self, totals: DataFrame) -> DataFrame:
        """Explode each aggregated row into one row per bit set in `passed`, adding `bit` and `filter_id`."""
        set_bits = "filter(transform(sequence(0, 63), at -> shiftleft(1L, at)), bit -> (passed & bit) != 0)"
        exploded = totals.withColumn("bit", explode(expr(set_bits)))
        return lookup_join(
            exploded,
            self.bits.select("word", "bit", "filter_id"),
            ["word", "bit"],
            fits=self.fits,
        )


def filtered_kpis(
    sessions: DataFrame, filters: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute KPIs with exact user counts for each saved filter, including filters that match no sessions."""
    total_columns = ["sessions", "users", "transactions", "revenue_usd"]
    rates = (
        "session_conversion_rate",
        "add_to_cart_rate",
        "cart_abandonment_rate",
        "checkout_completion_rate",
        "average_order_value_usd",
    )
    measures = list(
        dict.fromkeys(measure for rate in rates for measure in SESSION_RATES[rate])
    )
    bitmask = _FilterBitmask(filters, window)
    matched = bitmask.applied(sessions, "session_date", _SESSION_FILTERS).withColumn(
        "pattern", col("passed")
    )
    # The first grouping set sums sessions with the same bitmask; the second finds all filters that each user matches.
    grouping_sets = [("word", "pattern"), ("word", "user_pseudo_id")]
    aggregated = matched.groupingSets(
        grouping_sets, "word", "pattern", "user_pseudo_id"
    ).agg(
        grouping("pattern").cast("long").alias("users"),
        bit_or("passed").alias("passed"),
        *map(session_measure, measures),
    )
    aggregated = aggregated.withColumns(
        {name: expr(f"if(users = 0, {name}, 0)") for name in measures}
    )
    mask_totals = aggregated.groupBy("word", "passed").agg(
        *_sum_columns("users", *measures)
    )
    kpis = (
        bitmask.per_filter(mask_totals)
        .groupBy("filter_id")
        .agg(*_sum_columns("users", *measures))
    )
    kpis = kpis.select("filter_id", *total_columns, *map(session_rate, rates))
    return (
        filters.select("filter_id")
        .join(kpis, "filter_id", "left")
        .fillna(0, total_columns)
    )


def filtered_kpi_cards(
    sessions: DataFrame, filters: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the five KPI cards for each saved filter: the overall value and the latest week-over-week change.

    Weeks without matching sessions are skipped, and each week includes only the days in the filter's date range.
    """
    measures = ("sessions", "purchase_sessions", "transactions", "revenue_usd")
    bitmask = _FilterBitmask(filters, window)
    matched = bitmask.applied(sessions, "session_date", _SESSION_FILTERS)
    mask_totals = session_kpis(matched, ["word", "passed", "week_start"], measures)
    weekly = (
        bitmask.per_filter(mask_totals)
        .groupBy("filter_id", "week_start")
        .agg(*_sum_columns(*measures))
    )
    weekly = weekly.withColumn("week", struct("week_start", *measures))
    periods = (
        filters.select("filter_id")
        .join(weekly, "filter_id", "left")
        .groupBy("filter_id")
        .agg(
            struct(*(total(name).alias(name) for name in measures)).alias("whole"),
            sort_array(collect_list("week"), asc=False).alias("weeks"),
        )
    )
    latest = get("weeks", 0)
    previous = get("weeks", 1)

    def compute_kpi(kpi: str, period: Column) -> Column:
        if kpi in SESSION_RATES:
            return try_divide(*(period[measure] for measure in SESSION_RATES[kpi]))
        return period[kpi].cast("double")

    cards = (
        struct(
            lit(kpi).alias("card"),
            compute_kpi(kpi, col("whole")).alias("card_value"),
            latest.week_start.alias("week_start"),
            previous.week_start.alias("previous_week_start"),
            compute_kpi(kpi, latest).alias("week_value"),
            compute_kpi(kpi, previous).alias("previous_week_value"),
            relative_change(compute_kpi(kpi, latest), compute_kpi(kpi, previous)).alias(
                "week_change"
            ),
        )
        for kpi in _WEEKLY_CHANGES.values()
    )
    return periods.select("filter_id", inline(array(*cards)))


def product_user_rates(
    governed_items: DataFrame, filters: DataFrame, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute user-level view-to-cart and purchase rates per saved filter and product, ignoring event order."""
    bitmask = _FilterBitmask(filters, window)
    count_columns = list(USER_COUNT_COLUMNS.values())
    matched = bitmask.applied(
        filter_shopping_events(governed_items),
        "event_date",
        {"item_category": "item_categories"},
    )
    user_masks = matched.groupBy("word", "item_id", "user_pseudo_id").agg(
        bit_or("passed").alias("passed"),
        *(
            expr(f"bit_or(if(event_name = '{event}', passed, 0)) AS {name}")
            for event, name in USER_COUNT_COLUMNS.items()
        ),
    )
    mask_totals = user_masks.groupBy("word", "item_id", "passed", *count_columns).agg(
        count("user_pseudo_id").alias("users")
    )
    user_counts = (
        expr(f"sum(if(({name} & bit) != 0, users, 0)) AS {name}")
        for name in count_columns
    )
    products = (
        bitmask.per_filter(mask_totals)
        .groupBy("filter_id", "item_id")
        .agg(*user_counts)
    )
    return products.withColumns(
        {
            "view_to_cart_rate": try_divide("add_to_cart_users", "product_view_users"),
            "purchase_rate": try_divide("purchasing_users", "product_view_users"),
        }
    )
