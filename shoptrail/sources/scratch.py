"""Store intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss.

This module creates every scratch directory with a unique name and only ever deletes those directories: when
their `scope` ends or, if they are unscoped, when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shoptrail.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scoped_folders", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def _create_scratch_dir(spark: SparkSession, label: str) -> str:
    path = f"{_get_scratch_root(spark)}/shoptrail-{label}-{uuid.uuid4().hex}"
    files.make_folder(spark, path)
    return path


def create_app_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted on application exit, and return its path."""
    path = _create_scratch_dir(spark, label)
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def create_scoped_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory for the current `scope`, and return its path."""
    scope_dirs = _scoped_dirs.get()
    if scope_dirs is None:
        return create_app_scratch_dir(spark, label)
    path = _create_scratch_dir(spark, label)
    scope_dirs.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scoped scratch directories on exit, so they do not accumulate in long-running jobs."""
    scope_dirs: list[str] = []
    token = _scoped_dirs.set(scope_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in scope_dirs:
            fs, hadoop_path = files.resolve_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to scratch Parquet and read it back, using `spark` if given or else its own session.

    This truncates the lineage and gives downstream queries column pruning and accurate sizes for join planning.
    """
    spark = spark or df.sparkSession
    path = f"{create_scoped_scratch_dir(spark, 'table')}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate scratch tables it created."""
    path = f"{create_scoped_scratch_dir(spark, 'table')}/rows"
    with scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = f"STRUCT<{schema}>" if isinstance(schema, str) else schema
    return spark.range(0).select(lit(None).cast(row_type).alias("row")).select("row.*")
