"""The raw event store: nested events in Parquet, with one shard (partition directory) per `event_date`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    spark_partition_id,
    struct,
    timestamp_micros,
)
from pyspark.sql.types import StructType

from shoptrail.functions.measures import total
from shoptrail.functions.times import parse_shard_date
from shoptrail.operators.frames import union_with_label
from shoptrail.operators.skew import (
    fits_broadcast,
    rebalance_by,
    get_max_rows_per_task,
    compute_num_partitions,
)
from shoptrail.session import finer_splits, limit_listing_tasks
from shoptrail.sources import files
from shoptrail.sources.inputs import EVENT_SCHEMA, is_underpartitioned
from shoptrail.sources.scratch import materialize
from shoptrail.sources.warehouse import collect_partition_values
from shoptrail.window import DEFAULT_WINDOW, DateWindow

# Events have no unique ID, so deliveries are deduplicated on this composite key.
EVENT_KEY_COLUMNS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "event_bundle_sequence_id",
)

# Input splits align with row groups, not dates, so row and file counts may exceed their targets by this factor.
SPLIT_TOLERANCE_FACTOR = 3


def _needs_shuffle(export_df: DataFrame, num_tasks: int) -> bool:
    """Return whether writing without a shuffle would overload a task or produce too many small files."""
    counts_df = (
        export_df.select("event_date", spark_partition_id().alias("task"))
        .groupBy("task", "event_date")
        .count()
    )
    task_loads_df = counts_df.withColumn(
        "load", F.sum("count").over(Window.partitionBy("task"))
    )
    too_many_rows = F.max("load") > SPLIT_TOLERANCE_FACTOR * get_max_rows_per_task(
        export_df.sparkSession
    )
    too_many_files = count("*") > SPLIT_TOLERANCE_FACTOR * (
        num_tasks + count_distinct("event_date")
    )
    return bool(task_loads_df.agg(too_many_rows | too_many_files).first()[0])


def write_shards(export_df: DataFrame, path: str) -> None:
    """Write an export to a new directory, partitioned by date. `export_df` is scanned more than once.

    Each task sorts all its rows before writing, and decoded rows take over 20x their on-disk size, so splits
    are sized by row count. Exports usually arrive roughly in time order and need no shuffle. Unordered exports,
    or those with oversized row groups, are range-partitioned by event key to balance tasks despite date skew.
    """
    num_tasks = compute_num_partitions(export_df)
    is_small = is_underpartitioned(export_df)
    with finer_splits(export_df.sparkSession, num_tasks):
        if is_small or _needs_shuffle(export_df, num_tasks):
            export_df = export_df.repartitionByRange(num_tasks, *EVENT_KEY_COLUMNS)
        export_df.write.partitionBy("event_date").parquet(path)


def append_to_shards(events_df: DataFrame, path: str) -> None:
    """Rebalance events by date and append them to the shards. Skewed dates are split across several tasks."""
    rebalance_by(events_df, "event_date").write.partitionBy("event_date").parquet(
        path, mode="append"
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    limit_listing_tasks(spark)
    parsed_schema = StructType.fromDDL(schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def scan_events(
    spark: SparkSession, path: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Read the events in a date window, using partition pruning to skip other dates."""
    return _read(spark, path, EVENT_SCHEMA).filter(window.contains_shard())


def read_shards(
    spark: SparkSession, path: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Read all shards, including those whose partition value is not a valid date."""
    # Spark stores an empty partition value as null.
    return _read(spark, path, schema).fillna("", ["event_date"])


def read_matching_shards(
    events_df: DataFrame, path: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Read the shards for the dates in `events_df`, creating the store directory if it does not exist."""
    spark = events_df.sparkSession
    files.make_folder(spark, path)
    return read_shards(spark, path, schema).filter(
        col("event_date").isin(collect_partition_values(events_df, "event_date"))
    )


def summarize_shards(raw_df: DataFrame) -> DataFrame:
    """Return the event, parameter and item counts and the timestamp range for each date."""
    daily_df = raw_df.groupBy("event_date").agg(
        count("*").alias("event_count"),
        total(array_size("event_params.key")).alias("parameter_entries"),
        total(array_size("items.quantity")).alias("item_entries"),
        timestamp_micros(F.min("event_timestamp")).alias("first_event_ts"),
        timestamp_micros(F.max("event_timestamp")).alias("last_event_ts"),
    )
    return daily_df.withColumn("event_date", parse_shard_date("event_date"))


def merge_late_events(late_df: DataFrame, path: str) -> DataFrame:
    """Insert the earliest delivery of each new event, and return the inserted and skipped counts per date.

    Only shards for the dates in `late_df` are read, and existing files are never rewritten. Events are
    deduplicated against the shards themselves, so the merge is idempotent and safe to restart.
    """
    event_key = struct(*EVENT_KEY_COLUMNS).alias("identity")
    existing_keys_df = read_matching_shards(late_df, path).select(event_key)
    late_keys_df = late_df.select(event_key)
    if fits_broadcast(late_keys_df):
        # Prefilter with a broadcast semi-join so that only redelivered keys are shuffled.
        existing_keys_df = existing_keys_df.join(
            broadcast(late_keys_df), "identity", "left_semi"
        )
    event = struct(*StructType.fromDDL(EVENT_SCHEMA).names)
    deduplicated_df = late_df.groupBy(event_key).agg(
        min_by(event, "delivered_at").alias("event")
    )
    new_df = materialize(
        deduplicated_df.join(
            existing_keys_df.distinct(), "identity", "left_anti"
        ).select("event.*")
    )
    append_to_shards(new_df, path)
    counts_df = count_rows_per_day(delivered_rows=late_df, inserted_rows=new_df)
    return counts_df.selectExpr(
        "event_date", "inserted_rows", "delivered_rows - inserted_rows AS skipped_rows"
    )


def count_rows_per_day(**tables: DataFrame) -> DataFrame:
    """Count rows for each `event_date` in any of the tables, with one count column per table."""
    dates_df = union_with_label(
        "table", {name: df.select("event_date") for name, df in tables.items()}
    )
    return dates_df.groupBy("event_date").agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )
