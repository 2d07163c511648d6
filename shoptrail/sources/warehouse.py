"""A namespace of Parquet tables that supports full overwrites, partition overwrites and upserts."""

import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, collect_set, count, explode
from pyspark.sql.types import StructType

from shoptrail.operators.skew import rebalance_by
from shoptrail.session import limit_listing_tasks
from shoptrail.sources import files, scratch

# Up to this row count, opening files dominates write time, so table partitions are spread across all cores.
# Adaptive query execution would coalesce them into a single task.
SMALL_WRITE_ROWS = 200_000

# A partition is compacted once it contains files from more than this many appends.
MAX_APPENDS = 16

PartitionValue = date | int | str


@dataclass(frozen=True)
class Layout:
    """A table's partition column and the sort order within each file.

    Rows are shuffled by the partition column before writing, so tasks do not each write a small file to
    every partition. Set `already_grouped` to skip the shuffle for data such as time-ordered events.
    """

    partition_by: str
    cluster_by: tuple[str, ...] = ()
    already_grouped: bool = False


PRODUCTION_LAYOUTS = {
    "stg_events": Layout(
        "event_date", ("event_name", "user_pseudo_id"), already_grouped=True
    ),
    "stg_item_events": Layout(
        "event_date", ("event_name", "item_id"), already_grouped=True
    ),
    "fct_sessions": Layout(
        "session_date", ("acquisition_channel", "device_category", "user_pseudo_id")
    ),
    "fct_orders": Layout("order_date", ("acquisition_channel", "user_pseudo_id")),
    "mart_daily_performance": Layout(
        "session_date", ("acquisition_channel", "device_category")
    ),
    "mart_product_performance": Layout("event_date", ("item_category", "item_id")),
}


class MissingTableError(LookupError):
    """Raised when a table was never written or its last overwrite did not complete."""


def checked_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return name


class Warehouse:
    """Tables stored as directories under `location`, and registered in the catalog if `namespace` is set.

    The namespace is created if needed, and its directory is the default location. Each table directory also
    stores the schema, so later applications can read the tables even with an in-memory catalog. Tables
    without an entry in `layouts` are unpartitioned. Concurrent writes to the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str | None = None,
        location: str | None = None,
        layouts: Mapping[str, Layout] | None = None,
    ) -> None:
        if not (namespace or location):
            raise ValueError("a warehouse needs a namespace or a location")
        location = location and files.qualify_path(spark, location)
        if namespace:
            create_sql = f"CREATE DATABASE IF NOT EXISTS `{checked_name(namespace)}`"
            spark.sql(
                create_sql + (" LOCATION {location}" if location else ""),
                location=location,
            )
        limit_listing_tasks(spark)
        self.spark = spark
        self.namespace = namespace
        self.location = location or spark.catalog.getDatabase(namespace).locationUri
        self.layouts = dict(layouts or {})

    @classmethod
    def temporary(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create a warehouse in a scratch directory that lasts until the current scope or the application ends."""
        namespace = f"shoptrail_{uuid.uuid4().hex[:12]}" if in_catalog else None
        return cls(
            spark, namespace, scratch.create_scoped_scratch_dir(spark, "warehouse")
        )

    def with_layouts(self, layouts: Mapping[str, Layout]) -> "Warehouse":
        """Return a warehouse over the same tables, with `layouts` merged into the existing ones."""
        return Warehouse(
            self.spark, self.namespace, self.location, {**self.layouts, **layouts}
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{checked_name(name)}"

    def address(self, name: str) -> str:
        """Return the table's qualified name for display, or its path if there is no namespace."""
        return f"{self.namespace}.{name}" if self.namespace else self.path(name)

    def exists(self, name: str) -> bool:
        return files.read_json(self.spark, self._schema_file(name)) is not None

    def require(self, names: Iterable[str]) -> None:
        """Raise `MissingTableError` listing any of the given tables that are missing."""
        if missing := sorted(name for name in names if not self.exists(name)):
            raise MissingTableError(
                f"{self.namespace or self.location} has no complete {', '.join(missing)}"
            )

    def is_partitioned(self, name: str) -> bool:
        return bool(self._partition_folders(name))

    def read(
        self, name: str, partitions: Iterable[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the current table, or only the given partitions, preserving the original column order."""
        schema = self._schema(name)
        if partitions is None:
            return self._scan(name, schema)
        requested = set(map(str, partitions))
        paths = [
            path
            for partition, path in self._partition_folders(name).items()
            if partition in requested
        ]
        if not paths:
            return scratch.empty_table(self.spark, schema)
        return self.spark.read.load(
            paths, "parquet", schema, basePath=self.path(name)
        ).select(*schema.names)

    def replace(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`, which must not be derived from it, and return the stored table.

        The table is marked complete only once the row count read back matches the number written. The
        optional `row_count` is only a hint for choosing the write parallelism.
        """
        files.require_safe_to_overwrite(self.spark, self.path(name))
        if self.exists(name):
            if df.sameSemantics(self.read(name)):
                raise ValueError(
                    f"{self.address(name)} cannot be replaced by itself; derive it again from its source"
                )
            self.withdraw(name)
        observation = Observation()
        observed_df = self._arranged(name, df, row_count).observe(
            observation, count("*").alias("rows")
        )
        writer = (
            self._writer(name, observed_df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if self.namespace:
            writer.saveAsTable(self._catalog_name(name), path=self.path(name))
        else:
            writer.save(self.path(name))
        stored_df = self._scan(name, df.schema)
        expected_count = observation.get["rows"]
        actual_count = stored_df.count()
        if actual_count != expected_count:
            raise MissingTableError(
                f"{expected_count} rows were written to {self.path(name)}, but it holds {actual_count}"
            )
        self.declare(name, df.schema)
        return stored_df

    def declare(self, name: str, schema: StructType) -> None:
        """Write the table's schema file, marking the contents of its directory as complete and readable."""
        files.write_json(self.spark, self._schema_file(name), schema.jsonValue())

    def withdraw(self, name: str) -> None:
        """Mark a table as incomplete. Its data files remain until it is overwritten."""
        if self.exists(name):
            files.write_json(self.spark, self._schema_file(name), None)

    def register(self, name: str) -> None:
        """Register a declared, partitioned table that another writer populates in the catalog."""
        if self.namespace:
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self._catalog_name(name)} ({self._schema(name).toDDL()}) USING parquet
                    PARTITIONED BY ({self.layouts[name].partition_by}) LOCATION {{location}}""",
                location=self.path(name),
            )
            self.spark.catalog.refreshTable(self._catalog_name(name))

    def truncate(self, name: str) -> None:
        self.replace(name, scratch.empty_table(self.spark, self.read(name).schema))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        if not self.exists(name):
            self.replace(name, df)
            return
        self._writer(name, self._arranged(name, df)).save(
            self.path(name), mode="append"
        )
        self._refresh_catalog(name)

    def compact(self, name: str, partitions: Iterable[PartitionValue]) -> None:
        """Compact and deduplicate any of the given partitions with files from more than `MAX_APPENDS` appends."""

        def count_appends(partition_dir: str) -> int:
            paths = files.glob_paths(self.spark, f"{partition_dir}/part-*")
            return len(
                {re.search(r"part-\d+-([^/]{36})[^/]*$", path)[1] for path in paths}
            )

        dirs = self._partition_folders(name)
        fragmented = [
            value
            for value in map(str, partitions)
            if value in dirs and count_appends(dirs[value]) > MAX_APPENDS
        ]
        if fragmented:
            self.replace_partitions(
                name, self.read(name, fragmented).distinct(), fragmented
            )

    def write_like(self, name: str, df: DataFrame, staging_dir: str) -> None:
        """Overwrite `staging_dir` with `df` using a partitioned table's layout, ready for `adopt`."""
        self._writer(name, self._arranged(name, df)).save(
            staging_dir, mode="overwrite", partitionOverwriteMode="static"
        )

    def adopt(self, name: str, staging_dir: str) -> None:
        """Append by moving the files staged by `write_like` into the table. A retry moves only the remaining files."""
        for path in files.glob_paths(self.spark, f"{staging_dir}/*=*/part-*"):
            files.move(
                self.spark, path, "/".join([self.path(name), *path.split("/")[-2:]])
            )
        self._refresh_catalog(name)

    def load_partition(
        self, name: str, df: DataFrame, partition: PartitionValue
    ) -> None:
        """Overwrite one partition with `df`, which must not be derived from the table."""
        self._write_partition(name, df, partition)
        self._refresh_catalog(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Iterable[PartitionValue]
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all others untouched.

        Parquet has no atomic directory swap, and `df` may be derived from the partitions it replaces.
        The rows are therefore staged under `_pending` first, so `recover` can retry the overwrite.
        """
        observation = Observation()
        partition_col = self.layouts[name].partition_by
        metrics = count("*").alias("rows"), collect_set(
            col(partition_col).cast("string")
        ).alias("filled")
        df.observe(observation, *metrics).write.parquet(
            f"{self.path(name)}/_pending/rows", mode="overwrite"
        )
        to_clear = set(map(str, partitions)) - set(observation.get["filled"])
        files.write_json(
            self.spark,
            self._pending_file(name),
            {"rows": observation.get["rows"], "emptied": list(to_clear)},
        )
        self.recover(name)

    def recover(self, name: str) -> None:
        """Complete any pending partition overwrite. Writers call this before reading the table."""
        pending = files.read_json(self.spark, self._pending_file(name))
        if pending is None:
            return
        staged_df = self.spark.read.schema(self._schema(name)).parquet(
            f"{self.path(name)}/_pending/rows"
        )
        writer = self._writer(name, self._arranged(name, staged_df, pending["rows"]))
        writer.save(self.path(name), mode="overwrite", partitionOverwriteMode="dynamic")
        for partition in pending["emptied"]:
            self._write_partition(name, staged_df.limit(0), partition)
        self._refresh_catalog(name)
        files.write_json(self.spark, self._pending_file(name), None)
        scratch.empty_table(self.spark, staged_df.schema).write.parquet(
            f"{self.path(name)}/_pending/rows", mode="overwrite"
        )

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key: str,
        partitions: Collection[PartitionValue] | None = None,
    ) -> None:
        """Upsert rows by a unique, non-null key, rewriting only the affected `partitions`.

        A partition is affected if it holds the old or new version of a changed row. If `partitions` is omitted, all
        existing keys are scanned to find them. The upsert is idempotent. `changes_df` is scanned more than once.
        """
        if not self.exists(name):
            self.replace(name, changes_df, changes_df.count())
            return
        self.recover(name)
        if partitions is None:
            partition_col = self.layouts[name].partition_by
            matched_df = self.read(name).join(changes_df, key, "left_semi")
            partitions = collect_partition_values(
                matched_df.select(partition_col).union(
                    changes_df.select(partition_col)
                ),
                partition_col,
            )
        if partitions:
            self.replace_partitions(
                name,
                apply_upsert(self.read(name, partitions), changes_df, key),
                partitions,
            )

    def locate(
        self, name: str, changes_df: DataFrame, key: str, candidates_col: str
    ) -> set[PartitionValue]:
        """Return the partitions affected by an `upsert` of `changes_df`.

        `candidates_col` is an array of the partitions that may hold each row, most likely first. A row's own partition
        and its most likely candidate are searched first, so a very long session rarely requires scanning the rest.
        """
        partition_col = self.layouts[name].partition_by
        affected_partitions = set(collect_partition_values(changes_df, partition_col))
        if not self.exists(name):
            return affected_partitions
        self.recover(name)
        unmatched_df = changes_df.select(
            key, array_union(array(partition_col), candidates_col).alias("places")
        ).filter("size(places) > 1")
        for candidates in (F.slice("places", 1, 2), "places"):
            if not (
                partitions := collect_partition_values(
                    unmatched_df, explode(candidates)
                )
            ):
                break
            existing_df = self.read(name, partitions)
            affected_partitions.update(
                collect_partition_values(
                    existing_df.join(unmatched_df, key, "left_semi"), partition_col
                )
            )
            unmatched_df = unmatched_df.filter("size(places) > 2").join(
                existing_df, key, "left_anti"
            )
        return affected_partitions

    def _partition_folders(self, name: str) -> dict[str, str]:
        return {
            path.rpartition("=")[2]: path
            for path in files.glob_paths(self.spark, f"{self.path(name)}/*=*")
        }

    def _schema(self, name: str) -> StructType:
        schema_json = files.read_json(self.spark, self._schema_file(name))
        if schema_json is None:
            raise MissingTableError(f"there is no complete table at {self.path(name)}")
        return StructType.fromJson(schema_json).toNullable()

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def _write_partition(
        self, name: str, df: DataFrame, partition: PartitionValue
    ) -> None:
        partition_col = self.layouts[name].partition_by
        df.drop(partition_col).write.parquet(
            f"{self.path(name)}/{partition_col}={partition}", mode="overwrite"
        )

    def _arranged(
        self, name: str, df: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        layout = self.layouts.get(name)
        if layout is None or layout.already_grouped:
            return df
        if row_count is not None and row_count <= SMALL_WRITE_ROWS:
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, layout.partition_by
            )
        return rebalance_by(df, layout.partition_by)

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        layout = self.layouts.get(name)
        if layout is None:
            return df.write.format("parquet")
        sorted_df = df.sortWithinPartitions(layout.partition_by, *layout.cluster_by)
        return sorted_df.write.format("parquet").partitionBy(layout.partition_by)

    def _refresh_catalog(self, name: str) -> None:
        catalog = self.spark.catalog
        table = self._catalog_name(name)
        if self.namespace and catalog.tableExists(table):
            if name in self.layouts:
                catalog.recoverPartitions(table)
            catalog.refreshTable(table)

    def _catalog_name(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def _schema_file(self, name: str) -> str:
        return f"{self.path(name)}/_schema.json"

    def _pending_file(self, name: str) -> str:
        return f"{self.path(name)}/_pending/swap.json"


def apply_upsert(existing_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Return the result of upserting `changes_df` into `existing_df` by `key`."""
    return existing_df.join(changes_df, key, "left_anti").unionByName(changes_df)


def collect_partition_values(df: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct values of a partition column. There is one per directory, so the list is small."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]
