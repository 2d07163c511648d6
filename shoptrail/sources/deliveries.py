"""Track applied late-arriving rows in a log of source files and the delivery time ranges loaded from each."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from shoptrail.operators.skew import lookup_join
from shoptrail.sources.inputs import read_table
from shoptrail.sources.scratch import empty_table, materialize
from shoptrail.sources.warehouse import collect_partition_values
from shoptrail.window import DateWindow

# An entry covers the rows of a `source` delivered in [`delivered_since`, `delivered_before`); null means unbounded.
# `stamp` is the file's size and modification time. If it changes, `fingerprint` shows whether the rows changed too.
_LOG_ENTRY_SCHEMA = """
    source STRING, stamp STRING, fingerprint STRING, delivered_since TIMESTAMP, delivered_before TIMESTAMP,
    window_rows BIGINT"""


class DeliveryChangedError(ValueError):
    """Raised when the rows of an already applied file have changed."""


def build_log_entry(
    spark: SparkSession, source: str | None, window_rows: int
) -> DataFrame:
    """Build the log entry for a source that is applied in full."""
    entry = spark.range(1, numPartitions=1).select(
        lit(source).cast("string").alias("source"),
        lit(window_rows).cast("long").alias("window_rows"),
    )
    return empty_table(spark, _LOG_ENTRY_SCHEMA).unionByName(
        entry, allowMissingColumns=True
    )


def _list_pending_files(delivery_log: DataFrame, path: str) -> DataFrame:
    """List the files that may contain new rows, with their `stamp` and `last` log entry. Reads file metadata only."""
    stamp_expr = "concat_ws('@', length, unix_micros(modificationTime)) AS stamp"
    source_files = delivery_log.sparkSession.read.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS source", stamp_expr
    )
    latest_entry = max_by(
        struct("stamp", "fingerprint", "delivered_before"), "delivery"
    )
    file_progress = source_files.join(
        delivery_log.groupBy("source").agg(latest_entry.alias("last")), "source", "left"
    )
    return file_progress.filter(
        "NOT stamp <=> last.stamp OR last.delivered_before IS NOT NULL"
    )


def read_unapplied_rows(
    delivery_log: DataFrame,
    path: str,
    window: DateWindow,
    delivered_before: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the unapplied late rows under `path`, up to an optional cutoff, and the log entries that record them.

    Progress is tracked per file path, so files may arrive in any order and have overlapping delivery
    times. Identical rows in different files are not deduplicated.
    """
    pending_files = materialize(_list_pending_files(delivery_log, path))
    late_events = read_table(delivery_log.sparkSession, path, "late_events").select(
        "*", col("_metadata.file_path").alias("source")
    )
    late_events = lookup_join(
        late_events.filter(
            col("source").isin(collect_partition_values(pending_files, "source"))
        ),
        pending_files,
        ["source"],
    )
    cutoff = lit(delivered_before).cast("timestamp")
    is_deferred = (col("delivered_at") >= cutoff).eqNullSafe(True)
    is_due = (
        expr("last IS NULL OR delivered_at >= last.delivered_before") & ~is_deferred
    )
    checksum = F.sum(
        F.hash(
            "delivered_at",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            "ecommerce",
        )
    )
    file_stats = materialize(
        late_events.groupBy(*pending_files.columns).agg(
            concat_ws("/", count("*"), checksum).alias("fingerprint"),
            col("last.delivered_before").alias("delivered_since"),
            when(bool_or(is_deferred), cutoff).alias("delivered_before"),
            count_if(is_due & window.contains_shard()).alias("window_rows"),
            count_if(is_due).alias("due_rows"),
        )
    )
    if (
        changed_file := file_stats.filter("fingerprint != last.fingerprint")
        .select("source")
        .first()
    ):
        raise DeliveryChangedError(
            f"{changed_file.source} has changed since it was applied; deliver new rows in a new file"
        )
    return late_events.filter(is_due), file_stats.filter("due_rows > 0").drop(
        "last", "due_rows"
    )
