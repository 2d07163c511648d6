"""Split ordered groups of rows into contiguous shards, minimizing the size of the largest shard.

Spark computes a running total of row sizes, which gives every group an end offset. The minimum feasible capacity is
found by binary search with a greedy feasibility check. The check needs only the group boundaries near its cut points,
so it runs on a coarse sample of them, and Spark refines the intervals containing a cut until every cut is exact.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.batches import spare_name, with_arrow_columns
from shoptrail.sources.scratch import materialize, scope, materialize_with_cleanup

# Each refinement pass splits every unresolved interval into cells and collects each cell's first and last boundary.
CELLS_PER_STRETCH = 1_024
CELLS_PER_PASS = 65_536


class _BoundarySample:
    """A sample of group end offsets, held on the driver.

    `known` lists the sampled offsets in order, and `rows_before` maps each to its cumulative row count. `hiding`
    holds the offsets that may be followed by unsampled boundaries before the next known one.
    """

    def __init__(self, group_ends: DataFrame, total_size: int, total_rows: int) -> None:
        self.group_ends = group_ends
        self.total = total_size
        self.rows_before = {0: 0, total_size: total_rows}
        self.known = sorted(self.rows_before)
        self.hiding = {0}

    def greedy_cuts(self, capacity: int, shards: int) -> tuple[list[int], set[int]]:
        """Fill each shard greedily and return the cut points and the start offsets of unresolved intervals.

        A cut in an unresolved interval is an upper bound. A group that exceeds the capacity gets its own shard.
        """
        cuts, unresolved = [0], set()
        while cuts[-1] < self.total and len(cuts) <= shards:
            limit = cuts[-1] + capacity
            shard_end = self.known[bisect_right(self.known, limit) - 1]
            if shard_end in self.hiding:
                unresolved.add(shard_end)
                shard_end = limit
            cuts.append(max(shard_end, self.known[bisect_right(self.known, cuts[-1])]))
        return cuts, unresolved

    def refine(self, interval_starts: set[int]) -> None:
        lows = np.array(sorted(interval_starts))
        highs = np.array([self.known[bisect_right(self.known, low)] for low in lows])
        num_cells = max(min(CELLS_PER_STRETCH, CELLS_PER_PASS // len(lows)), 2)
        cell_widths = -((lows - highs) // num_cells)

        def assign_cells(ends: pa.Array) -> list[pa.Array]:
            ends = ends.to_numpy()
            idx = np.searchsorted(lows, ends) - 1
            return [
                pa.array(
                    idx * num_cells + (ends - lows[idx]) // cell_widths[idx],
                    mask=(idx < 0) | (ends >= highs[idx]),
                )
            ]

        binned_ends = with_arrow_columns(
            self.group_ends, "cell BIGINT", assign_cells, "end"
        ).filter("cell IS NOT NULL")
        cell_stats = binned_ends.groupBy("cell").agg(
            F.min("end"), F.min("rows"), F.max("end"), F.max("rows"), F.count("*")
        )
        self.hiding -= interval_starts
        for _, min_end, min_rows, max_end, max_rows, count in cell_stats.collect():
            self.rows_before |= {min_end: min_rows, max_end: max_rows}
            if count > 2:
                self.hiding.add(min_end)
        self.known = sorted(self.rows_before)

    def minimax_cuts(self, shards: int) -> list[int]:
        """Return the greedy cut points at the minimum feasible capacity.

        Resolving unsampled boundaries can only shorten a shard, so no smaller capacity is feasible, and the cuts
        are exact once none falls in an unresolved interval.
        """

        def is_feasible(capacity: int) -> bool:
            return self.greedy_cuts(capacity, shards)[0][-1] == self.total

        while True:
            cuts, unresolved = self.greedy_cuts(
                bisect_left(range(self.total), True, key=is_feasible), shards
            )
            if not unresolved:
                return cuts
            self.refine(unresolved)

    def with_spare_shards_used(self, cuts: list[int], shards: int) -> list[int]:
        """Fill any shards left unused by the greedy cuts by splitting the largest multi-group shards in half."""
        cuts, max_heap = list(cuts), sorted(
            (start - end, start, end) for start, end in pairwise(cuts)
        )
        while max_heap and len(cuts) <= shards:
            _, start, end = heapq.heappop(max_heap)
            if candidates := self.known[
                bisect_right(self.known, start) : bisect_left(self.known, end)
            ]:
                split_point = candidates[
                    np.abs(2 * np.array(candidates) - start - end).argmin()
                ]
                cuts.append(split_point)
                heapq.heappush(max_heap, (start - split_point, start, split_point))
                heapq.heappush(max_heap, (split_point - end, split_point, end))
        return sorted(cuts)


def _range_partition_with_offsets(
    rows: DataFrame, group_key: Column, size: Column, order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, adding the partition id (`slice`) and its running count (`rows`) and size (`end`)."""

    def add_running_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = total = 0
        for batch in filter(len, batches):
            counts = count + np.arange(1, len(batch) + 1)
            ends = total + np.cumsum(batch["size"].to_numpy())
            count, total = counts[-1], ends[-1]
            yield batch.append_column("rows", pa.array(counts)).append_column(
                "end", pa.array(ends)
            )

    # Row ids break ties so that equal rows can span partitions. Materializing keeps them stable across task retries.
    sort_key = struct(
        struct(*order).alias("given"), monotonically_increasing_id().alias("number")
    )
    row_size = greatest(size.cast("long"), lit(1)).alias("size")
    keyed = materialize(
        rows.select(
            group_key.alias("key"),
            sort_key.alias("turn"),
            row_size,
            struct("*").alias("row"),
        )
    )
    ordered = (
        keyed.repartitionByRange("key", "turn")
        .sortWithinPartitions("key", "turn")
        .drop("turn")
    )
    schema = StructType(
        [
            *ordered.schema,
            StructField("rows", LongType()),
            StructField("end", LongType()),
        ]
    )
    return ordered.mapInArrow(add_running_totals, schema).withColumn(
        "slice", spark_partition_id()
    )


def assign_shards(
    rows: DataFrame,
    shards: int,
    group_key: Column,
    size: Column,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based `shard` and a gapless, zero-based `slot` within it, ordered by `group_key` and then `order`.

    Rows with the same `group_key`, including null, share a shard. The largest shard's total `size` is minimal among
    all contiguous splits. An oversized group gets its own shard, and the remaining groups are balanced without it.
    Shards are empty only if there are too few groups. A size that is null or below 1 is treated as 1.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    spark = rows.sparkSession
    partitioned = materialize_with_cleanup(
        spark, lambda: _range_partition_with_offsets(rows, group_key, size, order)
    )
    # Collects only one row per shuffle partition.
    totals = (
        partitioned.groupBy("slice")
        .max("rows", "end")
        .toDF("slice", "rows", "end")
        .toArrow()
        .sort_by("slice")
    )
    row_offsets = lengths_to_offsets(totals["rows"].to_numpy())
    size_offsets = lengths_to_offsets(totals["end"].to_numpy())
    partition_offsets = pa.table(
        {
            "slice": totals["slice"],
            "rows_before": row_offsets[:-1],
            "size_before": size_offsets[:-1],
        }
    )
    with_global_offsets = partitioned.join(
        broadcast(spark.createDataFrame(partition_offsets)), "slice"
    ).selectExpr("key", "row", "rows_before + rows AS rows", "size_before + end AS end")
    with scope(spark):
        group_ends = (
            with_global_offsets.groupBy("key")
            .agg(F.max("rows").alias("rows"), F.max("end").alias("end"))
            .drop("key")
        )
        boundaries = _BoundarySample(
            materialize(group_ends), int(size_offsets[-1]), int(row_offsets[-1])
        )
        cuts = boundaries.with_spare_shards_used(
            boundaries.minimax_cuts(shards), shards
        )
    first_row_numbers = np.array([boundaries.rows_before[cut] + 1 for cut in cuts])

    def compute_shard_and_slot(
        ends: pa.Array, row_numbers: pa.Array
    ) -> list[np.ndarray]:
        shard_ids = np.searchsorted(cuts, ends.to_numpy()) - 1
        return [shard_ids, row_numbers.to_numpy() - first_row_numbers[shard_ids]]

    end_col = spare_name("end")
    row_number_col = spare_name("number")
    flattened = with_global_offsets.select(
        "row.*", col("end").alias(end_col), col("rows").alias(row_number_col)
    )
    return with_arrow_columns(
        flattened,
        "shard INT, slot BIGINT",
        compute_shard_and_slot,
        end_col,
        row_number_col,
    ).drop(end_col, row_number_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by `shard`, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
