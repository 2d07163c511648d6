"""Load the reporting tables from a data directory, or from a warehouse built from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.build import (
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    read_build_window,
    write_tables,
    invalidate_build_metadata,
)
from shoptrail.plans.parallel import run_concurrently
from shoptrail.plans.stored import (
    with_stored_layouts,
    load_warehouse,
    run_from_warehouse,
)
from shoptrail.plans.tables import ShopTables
from shoptrail.sources.inputs import read_input
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def _is_built(warehouse: Warehouse | None, window: DateWindow) -> bool:
    return (
        warehouse is not None
        and read_build_window(warehouse) == window
        and all(map(warehouse.exists, STAGING_TABLES))
    )


def shop(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> ShopTables:
    """Load the tables from the warehouse if it was built for this window, otherwise derive them from the export."""
    if _is_built(warehouse, window):
        return load_warehouse(
            warehouse, list(filter(warehouse.exists, WAREHOUSE_TABLES))
        )
    return ShopTables(read_input(spark, data_dir, "web_events"), window)


def load_shop_with_late_events(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> ShopTables:
    """Derive the tables from the union of the export and all late events, including duplicates."""
    late_events = read_input(spark, data_dir, "late_events").drop("delivered_at")
    return ShopTables(
        read_input(spark, data_dir, "web_events").unionByName(late_events), window
    )


def build_comparison_warehouses(
    spark: SparkSession, data_dir: str, window: DateWindow
) -> dict[str, Warehouse]:
    """Build two full temporary warehouses: `export` from the export alone, and `with_late` including late events."""
    sources = {
        "export": shop(spark, data_dir, window),
        "with_late": load_shop_with_late_events(spark, data_dir, window),
    }
    warehouses = {name: Warehouse.temporary(spark) for name in sources}
    run_concurrently(
        spark, lambda name: write_tables(sources[name], warehouses[name]), warehouses
    )
    return warehouses


def stored(
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    window: DateWindow,
    warehouse: Warehouse | None,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Overwrite one table in the warehouse (a temporary one if none is given) and read it back.

    A non-staging table is computed from the stored tables if the warehouse was built for this window.
    Otherwise it is computed from the export, with the `shared` intermediate tables materialized for reuse.
    """
    if table_name not in STAGING_TABLES and _is_built(warehouse, window):
        return run_from_warehouse(warehouse, [table_name])[table_name]
    tables = shop(spark, data_dir, window)
    warehouse = (
        with_stored_layouts(warehouse) if warehouse else Warehouse.temporary(spark)
    )
    invalidate_build_metadata(warehouse, window)
    return warehouse.replace(table_name, getattr(tables.keep(*shared), table_name))
