"""Run NumPy and Arrow functions over a DataFrame in size-limited batches."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptrail.sources.archive import ship_library

# Processing a text batch takes about 20x its size in memory, and each executor runs several Python workers.
BATCH_BYTES = 2 * 2**20

_TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and limit the Arrow batch size, unless it is already configured."""
    ship_library(spark)
    if spark.conf.get(_TRANSFER_BYTES_SETTING, None) is None:
        spark.conf.set(_TRANSFER_BYTES_SETTING, BATCH_BYTES // 3)


def _split_batch(batch: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if batch.nbytes <= max_bytes or len(batch) <= 1:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)


def rebatch(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Regroup rows into non-empty batches of at most `max_bytes`. An oversized row gets its own batch."""
    buffer: list[pa.Array] = []
    buffered_bytes = 0
    for chunk in (
        chunk
        for batch in batches
        if len(batch)
        for chunk in _split_batch(batch, max_bytes)
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            combined = pa.concat_arrays(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_arrays(buffer)


def spare_name(label: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:8]}"


def whole_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    batch_fn: Callable[..., Sequence[pa.Array | np.ndarray | list]],
    *input_cols: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed by calling `batch_fn` with one Arrow array per input column.

    Only `input_cols` are serialized to Python. All other columns stay in the JVM, where they are pruned if unused.
    """
    prepare_workers(df.sparkSession)
    result_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(batches, batch_bytes):
            results = zip(batch_fn(*batch.flatten()), fields, strict=True)
            columns = [pa.array(values, field.type) for values, field in results]
            yield from _split_batch(
                pa.StructArray.from_arrays(columns, fields=fields), BATCH_BYTES
            )
        # Python workers are reused across tasks, so release unused memory now.
        pa.default_memory_pool().release_unused()

    # The UDF is deterministic. Marking it nondeterministic stops Spark from re-evaluating it for each use of a result.
    batch_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = spare_name("computed")
    result_df = df.withColumn(result_col, batch_udf(struct(*input_cols)))
    return result_df.withColumns(
        {field.name: col(result_col)[field.name] for field in fields}
    ).drop(result_col)
