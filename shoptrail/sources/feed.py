"""Ingest JSON Lines events into the daily shards and quarantine invalid lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    sha2,
    when,
)

from shoptrail.functions.times import parse_shard_date
from shoptrail.sources import files
from shoptrail.sources.inputs import EVENT_SCHEMA, is_underpartitioned
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shards import append_to_shards, read_shards, read_matching_shards

STATUS_ACCEPTED = "accepted"

# Ingested events keep the key of their source line. Readers using the plain event schema ignore these columns.
_LINE_KEYS = ["file_name", "line_id"]
_LOADED_SCHEMA = f"file_name STRING, line_id BIGINT, {EVENT_SCHEMA}"
_QUARANTINE_SCHEMA = "file_name STRING, line_id BIGINT, payload STRING, status STRING"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class FeedStore:
    """All feed lines ingested so far: parsed events in the shards and raw payloads in the quarantine."""

    accepted: DataFrame
    quarantined: DataFrame


def parse_feed(lines_df: DataFrame) -> DataFrame:
    """Add the parsed `event` struct and a `status` column: accepted, or the first validation failure."""
    # Spark stops after the first JSON value and ignores trailing text, so parse the payload in an array between
    # two sentinels. A payload cannot forge a sentinel to escape the array, since it cannot contain its own hash.
    digest = sha2("payload", 256)
    wrapped = format_string(
        '{"events":[{"event_name":"%1$s"},%2$s,{"event_name":"%1$s"}]}',
        digest,
        "payload",
    )
    parsed_df = lines_df.withColumn(
        "parsed",
        from_json(
            wrapped,
            f"events ARRAY<STRUCT<{EVENT_SCHEMA}>>, corrupt STRING",
            _STRICT_JSON_OPTIONS,
        ),
    )
    start_sentinel, event, end_sentinel = (
        get("parsed.events", index) for index in range(3)
    )
    is_well_formed = (
        isnull("parsed.corrupt")
        & event.isNotNull()
        & start_sentinel["event_name"].eqNullSafe(digest)
        & end_sentinel["event_name"].eqNullSafe(digest)
    )
    status = (
        when(~is_well_formed, "malformed")
        .when(parse_shard_date(event["event_date"]).isNull(), "bad_date")
        .when(event["event_timestamp"].isNull(), "missing_timestamp")
        .when(coalesce(event["event_name"], lit("")) == "", "missing_name")
        .otherwise(STATUS_ACCEPTED)
    )
    return parsed_df.withColumns({"event": event, "status": status}).drop("parsed")


def ingest_feed(
    lines_df: DataFrame, shards_path: str, quarantine_path: str
) -> FeedStore:
    """Write each line exactly once to either the shards or the quarantine.

    Previously ingested lines are skipped, so the load is idempotent and safe to restart after a failure.
    """
    spark = lines_df.sparkSession
    if is_underpartitioned(lines_df):
        # Parsing a line costs far more than shuffling it.
        lines_df = lines_df.repartition(
            spark.sparkContext.defaultParallelism, "line_id"
        )
    is_accepted = col("status") == STATUS_ACCEPTED
    parsed_df = materialize(
        parse_feed(lines_df).withColumn("payload", when(~is_accepted, col("payload")))
    )

    events_df = parsed_df.filter(is_accepted).select(*_LINE_KEYS, "event.*")
    existing_df = read_matching_shards(events_df, shards_path, _LOADED_SCHEMA)
    append_to_shards(events_df.join(existing_df, _LINE_KEYS, "left_anti"), shards_path)

    quarantine_reader = spark.read.schema(_QUARANTINE_SCHEMA)
    files.make_folder(spark, quarantine_path)
    rejected_df = parsed_df.filter(~is_accepted).select(
        *_LINE_KEYS, "payload", "status"
    )
    new_rejected_df = rejected_df.join(
        quarantine_reader.parquet(quarantine_path), _LINE_KEYS, "left_anti"
    )
    new_rejected_df.write.parquet(quarantine_path, mode="append")

    accepted_df = read_shards(spark, shards_path, _LOADED_SCHEMA).filter(
        "line_id IS NOT NULL"
    )
    return FeedStore(accepted_df, quarantine_reader.parquet(quarantine_path))
