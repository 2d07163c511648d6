"""Write and verify extract manifests, which record each file's row count, SHA-256 and source as JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    substring_index,
)

from shoptrail.sources.extracts import csv_reader
from shoptrail.window import DateWindow

MANIFEST_SCHEMA = """
    path STRING, extract STRING, row_count BIGINT, sha256 STRING, source_query STRING,
    window_start DATE, window_end DATE"""

_DATA_FILE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
    # Bypass Hadoop's local file system checksums, so a modified file is reported instead of failing the job.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class StaleManifestError(RuntimeError):
    """Raised when the files do not match the manifest."""


def _manifest_path(root: str) -> str:
    return f"{root}/manifest"


def compute_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Compute, on the executors, the row count and SHA-256 of each CSV file in the extracts directly under `root`."""
    path = substring_index("_metadata.file_path", "/", -2).alias("path")
    contents_df = spark.read.format("binaryFile").load(root, **_DATA_FILE_READ_OPTIONS)
    # The extracts have different schemas, so read each header as a record and subtract it from the count.
    records_df = (
        csv_reader(spark)
        .options(**_DATA_FILE_READ_OPTIONS)
        .csv(root, "first_field STRING", header=False)
    )
    return (
        contents_df.select(path, sha2("content", 256).alias("sha256"))
        .join(records_df.select(path).groupBy("path").count(), "path", "left")
        .selectExpr(
            "path",
            "substring_index(path, '/', 1) AS extract",
            "zeroifnull(count - 1) AS row_count",
            "sha256",
        )
    )


def write_manifest(
    spark: SparkSession,
    root: str,
    window: DateWindow,
    source_query: Column | str = "extract",
) -> DataFrame:
    """Write and return the manifest for `root`. `source_query` defaults to each extract's directory name."""
    manifest_df = compute_file_stats(spark, root).withColumns(
        {
            "source_query": (
                col(source_query) if isinstance(source_query, str) else source_query
            ),
            "window_start": lit(window.start),
            "window_end": lit(window.end),
        }
    )
    manifest_df.hint("rebalance").sortWithinPartitions("path").write.json(
        _manifest_path(root), mode="overwrite"
    )
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.json(_manifest_path(root), MANIFEST_SCHEMA, mode="FAILFAST")


def summarize_manifest(manifest_df: DataFrame) -> DataFrame:
    """Return the row count, file count and file digests (ordered by path) for each source query."""
    digests = sort_array(collect_list(struct("path", "sha256")))["sha256"]
    return manifest_df.groupBy("source_query").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        array_join(digests, ",").alias("sha256"),
    )


def verify_manifest(
    actual_df: DataFrame, manifest_df: DataFrame, group_by: str = "extract"
) -> DataFrame:
    """Compare the output of `compute_file_stats` with a manifest, grouped by "extract" or "path".

    The status is, in order of precedence: missing, extra, changed, miscounted or ok.
    """
    joined_df = actual_df.selectExpr(
        "path", "extract", "row_count AS actual_rows", "sha256 AS actual_digest"
    ).join(
        manifest_df.selectExpr(
            "path", "extract", "row_count AS recorded_rows", "sha256 AS recorded_digest"
        ),
        ["path", "extract"],
        "full",
    )
    status_sql = """
        CASE WHEN count(actual_digest) = 0 THEN 'missing'
             WHEN count(recorded_digest) = 0 THEN 'extra'
             WHEN NOT every(actual_digest <=> recorded_digest) THEN 'changed'
             WHEN NOT every(actual_rows <=> recorded_rows) THEN 'miscounted'
             ELSE 'ok' END"""
    return joined_df.groupBy(group_by).agg(
        F.sum("recorded_rows").alias("recorded_rows"),
        F.sum("actual_rows").alias("actual_rows"),
        expr(status_sql).alias("status"),
    )


def require_valid_manifest(verification_df: DataFrame, root: str) -> None:
    """Raise `StaleManifestError` unless every row returned by `verify_manifest` has status ok."""
    failure_counts = (
        verification_df.filter("status != 'ok'").groupBy("status").count().collect()
    )
    if failure_counts:
        summary = ", ".join(
            f"{count} {status}" for status, count in sorted(failure_counts)
        )
        raise StaleManifestError(f"the manifest of {root} is stale: {summary}")
