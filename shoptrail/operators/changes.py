"""Row-level diffs between two versions of a table. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct, to_json, when, xxhash64

from shoptrail.operators.skew import compute_num_partitions

# Absolute tolerance for the floating-point error caused by summing doubles in a different order.
DOUBLE_TOLERANCE = 1e-6

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _rows_match(df: DataFrame, tolerance: float) -> Column:
    """Return a condition that is true when the `old` and `new` structs match in every column of `df`."""
    conditions = (
        (
            f"(old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) <= {tolerance}D) IS TRUE"
            if data_type == "double"
            else f"old.{name} <=> new.{name}"
        )
        for name, data_type in df.dtypes
    )
    return expr(" AND ".join(conditions))


def _join_versions(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    join_key = struct(*key).alias("key") if key else lit(0).alias("key")
    return old.select(join_key, struct("*").alias("old")).join(
        new.select(join_key, struct("*").alias("new")), "key", how
    )


def with_change_kind(
    current: DataFrame, previous: DataFrame, key: str, tolerance: float = 0
) -> DataFrame:
    """Mark each row as inserted, updated or unchanged since `previous`. Doubles may differ by `tolerance`."""
    kind = (
        when(isnull("old"), "inserted")
        .when(_rows_match(current, tolerance), "unchanged")
        .otherwise("updated")
    )
    return _join_versions(previous, current, [key], "right").select(
        "new.*", kind.alias("change_kind")
    )


def _format_diff(pairs: DataFrame, copies: Column) -> DataFrame:
    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    json_columns = (
        to_json(side, _JSON_OPTIONS).alias(f"{side}_row") for side in ("old", "new")
    )
    return pairs.select(
        kind.alias("change_kind"), copies.cast("long").alias("copies"), *json_columns
    )


def diff_keyed_rows(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    tolerance: float = DOUBLE_TOLERANCE,
) -> DataFrame:
    """Diff a table by unique key, returning `change_kind`, `copies` and JSON for each added, removed or changed row."""
    pairs = _join_versions(old, new, key, "full")
    return _format_diff(
        pairs.filter(isnull("old") | isnull("new") | ~_rows_match(new, tolerance)),
        lit(1),
    )


def diff_unkeyed_rows(
    old: DataFrame, new: DataFrame, partition_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Like `diff_keyed_rows` for a table without a key. `copies` counts the added or removed occurrences of a row.

    Rows with equal `partition_by` values go to the same task, so the shuffle compresses well if they are similar.
    This only affects partitioning: rows still match only if they are equal in every column.
    """
    hash_and_row = xxhash64(*(partition_by or new.columns)).alias("place"), struct(
        *new.columns
    ).alias("row")
    signed = old.select(*hash_and_row, lit(-1).alias("sign")).union(
        new.select(*hash_and_row, lit(1))
    )
    # Duplicates are rare within one version, so map-side aggregation would hold whole files in memory for no benefit.
    repartitioned = signed.repartition(compute_num_partitions(signed), "place")
    net_counts = repartitioned.groupBy("place", "row").agg(
        F.sum("sign").alias("surplus")
    )
    pairs = net_counts.filter("surplus != 0").selectExpr(
        "if(surplus < 0, row, NULL) AS old",
        "if(surplus > 0, row, NULL) AS new",
        "surplus",
    )
    return _format_diff(pairs, F.abs("surplus"))
