"""Shared streaming infrastructure: the file source, checkpoints, triggers and the table sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.sources import files, scratch
from shoptrail.sources.inputs import EVENT_SCHEMA
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow

# Split a backlog into micro-batches of this size, so that a restart reprocesses only the last one.
MAX_BYTES_PER_BATCH = 2**39


def read_event_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from the Parquet files in a directory or its daily shards, or from a single file."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    # By default Spark ignores files modified over a week before the newest one, which could skip a backfill.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamTarget:
    """The target warehouse, event date window and trigger interval of a streaming job.

    Without an `interval` such as "1 minute", the job processes the available data and stops. Its checkpoint is
    stored in the warehouse, so restarting the job on the same warehouse resumes where it left off.
    """

    warehouse: Warehouse
    window: DateWindow = DEFAULT_WINDOW
    interval: str | None = None

    def start(self, table_name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger_options).start(
            queryName=self.warehouse.address(table_name),
            checkpointLocation=f"{self.warehouse.location}/_checkpoints/{table_name}",
        )

    def on_changes(
        self,
        table_name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Start a query that calls `handler` with the new and updated rows of each micro-batch.

        Spark replays an interrupted micro-batch with the same rows, so `handler` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            # Adaptive query execution is disabled in the stream's session, so continue in the warehouse's session.
            with scratch.scope(self.warehouse.spark):
                handler(scratch.materialize(batch_df, self.warehouse.spark))

        return self.start(
            table_name,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )
