"""Builders for small test inputs. All users, orders and addresses are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.plans.tables import ShopTables
from shoptrail.sources.inputs import EVENT_SCHEMA, INPUT_SCHEMAS, input_path

# Test times are offsets in seconds from noon UTC on the first Monday of the default window.
BASE_TIME = datetime(2020, 11, 2, 12, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86_400


def timestamp_at(at: float) -> datetime:
    return BASE_TIME + timedelta(seconds=at)


def param(key: str | None, value: int | str | None) -> dict:
    return {
        "key": key,
        "value": {"int_value" if isinstance(value, int) else "string_value": value},
    }


def item(item_id: str | None = "A", name: str | None = None, **fields: object) -> dict:
    return {
        "item_id": item_id,
        "item_name": item_id if name is None else name,
        **fields,
    }


def event(
    name: str = "page_view",
    at: float = 0,
    *,
    user: str | None = "u1",
    session: int | None = 1,
    params: Mapping[str, int | str | None] | None = None,
    **columns: object,
) -> dict:
    """Build a raw event. Use `columns` to set or override any column."""
    return {
        "event_date": f"{timestamp_at(at):%Y%m%d}",
        "event_timestamp": int(BASE_TIME.timestamp()) * 10**6 + round(at * 10**6),
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": [
            param(*entry)
            for entry in {"ga_session_id": session, **(params or {})}.items()
        ],
        **columns,
    }


def purchase(
    transaction_id: str | None,
    revenue: float | None = 10.0,
    at: float = 0,
    quantity: int | None = None,
    **kwargs: object,
) -> dict:
    ecommerce = {
        "transaction_id": transaction_id,
        "purchase_revenue_in_usd": revenue,
        "total_item_quantity": quantity,
    }
    return event("purchase", at, ecommerce=ecommerce, **kwargs)


def with_delivery_time(raw_event: dict, at: float) -> dict:
    return {**raw_event, "delivered_at": timestamp_at(at)}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def make_shop_tables(spark: SparkSession, *events: dict) -> ShopTables:
    return ShopTables(make_df(spark, EVENT_SCHEMA, events))


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), input_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars for a single column. Timestamps are in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return values[0] if len(values) == 1 else list(zip(*values))


def collect_by_key(table: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows_by_key = dict(zip(collect_rows(table, key), collect_rows(table, *columns)))
    assert len(rows_by_key) == table.num_rows, f"{key} is not unique"
    return rows_by_key


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the data files under a directory. Spark never reuses file names, so a rewrite changes the result."""
    return {
        path
        for path in Path(str(directory).removeprefix("file:")).rglob("part-*")
        if "_pending" not in path.parts
    }
