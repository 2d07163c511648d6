"""SparkSession setup, with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state for sessions and orders never expires, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A build generates more classes than the default codegen cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit partition discovery to one wave of tasks, unless its parallelism is already configured.

    By default Spark launches one task per directory, and the scheduling overhead far exceeds the listing time.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(spark.sparkContext.defaultParallelism, 8)
        )


@contextmanager
def finer_splits(spark: SparkSession, splits: int) -> Iterator[None]:
    """Request at least `splits` partitions for file scans run inside the block. Row groups are never split."""
    previous_value = spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
    spark.conf.set(_MIN_PARTITION_NUM_KEY, max(splits, int(previous_value or 1)))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MIN_PARTITION_NUM_KEY)
        else:
            spark.conf.set(_MIN_PARTITION_NUM_KEY, previous_value)
