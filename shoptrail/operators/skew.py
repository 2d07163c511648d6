"""Skew-tolerant window aggregations and joins.

A single bot can generate a third of all events. Aggregations tolerate this through partial aggregation before
the shuffle, but a window or a join sends all rows of a key to one task. These operators detect hot keys from
a small sample and distribute them across many tasks. Sampling only affects partitioning: results are exact
and match those of a regular window or join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.sources.scratch import materialize

# Maximum rows of a single key that one task should process. Keys with more rows are split into chunks.
MAX_ROWS_PER_TASK_KEY = "spark.shoptrail.maxKeyRowsPerTask"
DEFAULT_MAX_ROWS_PER_TASK = 200_000

# Expected number of sampled rows for a key that is exactly at that limit.
SAMPLES_PER_TASK = 16

# The window's shuffle hash-partitions the slices, so each chunk is split further to balance the tasks.
SLICES_PER_CHUNK = 4

# Limits on the hot key metadata that is collected or broadcast. A key outside the top 10,000 holds less than
# 0.01% of the rows and uses the regular window or join.
MAX_HOT_KEYS = 10_000
MAX_CHUNKS = 50_000

MAX_BROADCAST_BYTES_KEY = "spark.shoptrail.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the configured maximum rows of a single key that one task should process."""
    return int(spark.conf.get(MAX_ROWS_PER_TASK_KEY, str(DEFAULT_MAX_ROWS_PER_TASK)))


def compute_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses every core and keeps each task within `get_max_rows_per_task`.

    This triggers a count, so `rows` should be materialized.
    """
    spark = rows.sparkSession
    return max(
        math.ceil(rows.count() / get_max_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys of a table. `pieces` maps the hash of the key `columns` to that key's chunk count."""

    columns: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> "HotKeys":
        max_rows = get_max_rows_per_task(rows.sparkSession)
        fraction = min(SAMPLES_PER_TASK / max_rows, 1.0)
        threshold = fraction * max_rows
        sample_counts = (
            rows.select(*columns)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*columns))
            .count()
        )
        top_keys = (
            sample_counts.filter(col("count") > threshold)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            columns,
            {
                key_hash: min(math.ceil(count / threshold), MAX_CHUNKS)
                for key_hash, count in top_keys
            },
        )

    def marked(self, rows: DataFrame) -> DataFrame:
        """Add a `_pieces` column with the chunk count of each row's key, or null if the key is not hot."""
        chunk_counts = pa.table(
            {"_key_hash": list(self.pieces), "_pieces": list(self.pieces.values())}
        )
        hashed = rows.withColumn("_key_hash", xxhash64(*self.columns))
        return hashed.join(
            broadcast(rows.sparkSession.createDataFrame(chunk_counts)),
            "_key_hash",
            "left",
        ).drop("_key_hash")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a `salted_join` with these hot keys, so that repeated joins on one table need not resample it."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted {how} join would repeat unmatched lookup rows")
        if not self.pieces:
            return rows.join(lookup, list(self.columns), how)
        num_salts = coalesce("_pieces", lit(1))
        # Use a row hash instead of a random salt so that partitioning is deterministic across task retries.
        salted_rows = self.marked(rows).withColumn(
            "_salt", pmod(xxhash64(*rows.columns), num_salts)
        )
        replicated_lookup = self.marked(lookup).withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_lookup, [*self.columns, "_salt"], how).drop(
            "_salt", "_pieces"
        )


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by `column`, letting adaptive query execution (AQE) split skewed partitions if it is enabled."""
    # Spark ignores the rebalance hint when AQE is disabled.
    aqe_enabled = (
        rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return rows.hint("rebalance", column) if aqe_enabled else rows.repartition(column)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` with few rows per key, salting hot keys. Supports inner, left, semi and anti joins.

    Rows with a hot key, including null, are distributed across several salts, and only that key's lookup rows
    are replicated to each salt. `rows` is read more than once, so it should be materialized.
    """
    return HotKeys.of(rows, keys).join(rows, lookup, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame, measured as uncompressed JSON, is within the broadcast size limit."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return (
        df.selectExpr("zeroifnull(sum(octet_length(to_json(struct(*)))))").first()[0]
        <= max_bytes
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, and fall back to `salted_join` otherwise.

    Pass `fits` to skip the size check if the lookup's size, or an upper bound on it, is already known.
    """
    if fits_broadcast(lookup) if fits is None else fits:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


@dataclass(frozen=True)
class _RunningAggregates:
    """Running aggregates that can be computed in a single window or slice by slice."""

    sums: Mapping[str, Column]
    latest: Mapping[str, Column]
    descending: bool

    def ordering(self, columns: Sequence[str]) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in columns]

    def run(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(*self.ordering(order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns(
            {
                name: coalesce(F.sum(value).over(preceding), lit(0))
                for name, value in self.sums.items()
            }
            | {
                name: last(value, ignorenulls=True).over(preceding)
                for name, value in self.latest.items()
            }
        )

    def run_in_slices(
        self, sliced: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Compute running aggregates within each `_slice` of a key, then apply the carry-over from earlier slices."""
        last_by = min_by if self.descending else max_by
        slice_totals = sliced.groupBy(*keys, "_slice").agg(
            *(F.sum(value).alias(name) for name, value in self.sums.items()),
            *(
                last_by(value, when(value.isNotNull(), struct(*order))).alias(name)
                for name, value in self.latest.items()
            ),
        )
        cross_slice_aggs = _RunningAggregates(
            {name: col(name) for name in self.sums},
            {name: col(name) for name in self.latest},
            descending=False,
        )
        slice_id = struct(*keys, "_slice").alias("_slice_id")
        carryover = cross_slice_aggs.run(slice_totals, keys, ["_slice"]).select(
            slice_id, struct(*self.sums, *self.latest).alias("_carried")
        )
        within_slice = self.run(sliced, [*keys, "_slice"], order).select("*", slice_id)
        # Safe to broadcast: `carryover` has at most MAX_CHUNKS + MAX_HOT_KEYS rows.
        return within_slice.join(broadcast(carryover), "_slice_id", "left").withColumns(
            {name: expr(f"{name} + _carried.{name}") for name in self.sums}
            | {name: coalesce(name, f"_carried.{name}") for name in self.latest}
        )


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` and sorted by `order`, excluding the current row.

    Each entry in `sums` adds the running sum of an expression, which is 0 on the first row. Each entry in
    `latest` adds the last non-null value of an expression. Ties in `order` are broken arbitrarily.

    Regular keys use a single window. Hot keys are range-partitioned into consecutive slices.
    """
    aggregates = _RunningAggregates(sums or {}, latest or {}, descending)
    # Materialize the row IDs and slice IDs so that they are stable across task retries.
    indexed = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    order = [*order, "_row"]
    output_columns = [*rows.columns, *aggregates.sums, *aggregates.latest]
    hot_keys = HotKeys.of(indexed, keys)
    if not hot_keys.pieces:
        return aggregates.run(indexed, keys, order).select(*output_columns)
    tagged = hot_keys.marked(indexed)
    num_slices = min(SLICES_PER_CHUNK * sum(hot_keys.pieces.values()), MAX_CHUNKS)
    hot_rows = tagged.filter("_pieces IS NOT NULL").repartitionByRange(
        num_slices, *keys, *aggregates.ordering(order)
    )
    sliced = materialize(hot_rows.withColumn("_slice", spark_partition_id()))
    regular_rows = aggregates.run(tagged.filter("_pieces IS NULL"), keys, order)
    return regular_rows.select(*output_columns).union(
        aggregates.run_in_slices(sliced, keys, order).select(*output_columns)
    )


def as_of_join(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    probe_time: str,
    candidate_time: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add a `match` struct to each probe row with the nearest earlier candidate for its key, or null.

    `forward` matches the nearest later candidate instead. `inclusive` allows a match at the same timestamp.
    Candidates with equal timestamps are compared on their other columns: the largest is chosen, or the smallest
    with `forward`. Both inputs are unioned into one timeline per key, which avoids a many-to-many join.
    """
    candidate_fields = [
        candidate_time,
        *(name for name in candidates.columns if name not in (key, candidate_time)),
    ]
    candidate_tiebreaker = 1 if forward == inclusive else -1
    probe_rows = probes.selectExpr(
        key, f"{probe_time} AS at", "0 AS turn", "struct(*) AS probe"
    )
    candidate_rows = candidates.filter(
        f"{key} IS NOT NULL AND {candidate_time} IS NOT NULL"
    ).selectExpr(
        key,
        f"{candidate_time} AS at",
        f"{candidate_tiebreaker} AS turn",
        f"struct({', '.join(candidate_fields)}) AS candidate",
    )
    timeline = add_running_aggregates(
        probe_rows.unionByName(candidate_rows, allowMissingColumns=True),
        [key],
        ["at", "turn", "candidate"],
        latest={"match": col("candidate")},
        descending=forward,
    )
    return timeline.filter("turn = 0").selectExpr(
        "probe.*", "if(at IS NULL, NULL, match) AS match"
    )


def lower_median(
    rows: DataFrame, keys: Sequence[str], column: str, weight_column: str
) -> DataFrame:
    """Return the exact lower median of `column`, under the same name, for each group with a non-null value.

    `weight_column` holds the number of values each row represents. Spark's exact percentile keeps every
    distinct value of a group in one task's memory, so this uses a distributed ranking instead.
    """
    values = rows.filter(col(column).isNotNull()).select(
        struct(*keys).alias("_group"), column, weight_column
    )
    ranked = add_running_aggregates(
        values, ["_group"], [column], sums={"_before": col(weight_column)}
    )
    group_sizes = ranked.groupBy("_group").agg(F.sum(weight_column).alias("_size"))
    lower_half = salted_join(ranked, group_sizes, ["_group"]).filter(
        "2 * _before < _size"
    )
    return (
        lower_half.groupBy("_group")
        .agg(F.max(column).alias(column))
        .select("_group.*", column)
    )
