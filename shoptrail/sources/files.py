"""Helpers for small metadata files on any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import re
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the names of Spark's data files, partition directories and metadata files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|\w+=|[_.]")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    # Looking up the fully qualified class name avoids a JVM round trip per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file within its file system, creating parent directories as needed."""
    (fs, source_path), (_, target_path) = resolve_path(spark, path), resolve_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"{path} could not be moved to {target}")


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output, so a mistyped target cannot delete unrelated files."""
    fs, hadoop_path = resolve_path(spark, path)
    for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = entry.getPath().getName()
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise FileExistsError(
                f"{path} is not replaced, because {name} there is not part of a table or extract"
            )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Return the value stored by `write_json`, or None if the file is missing or partially written."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
