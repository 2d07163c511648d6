"""CSV extracts for dashboard tools: directories of UTF-8 files with headers, read in file name order."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    input_file_name,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shoptrail.functions.measures import total
from shoptrail.sources import files

# Multiline CSV files are not splittable, so this limits how much a single task reads or hashes.
MAX_ROWS_PER_FILE = 250_000

# Follow RFC 4180, which escapes a quote by doubling it. Spark defaults to a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class ExtractError(ValueError):
    """Base class for errors caused by an unusable extract."""


class MissingExtractError(ExtractError):
    """Raised when the extract does not exist."""


class MissingColumnsError(ExtractError):
    """Raised when the extract is missing required columns."""


class EmptyExtractError(ExtractError):
    """Raised when the extract has no data rows."""


def csv_writer(
    df: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS,
        timestampFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=max_rows_per_file,
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=True)


def write_extract(
    df: DataFrame,
    path: str,
    sort_exprs: Sequence[str] = (),
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Overwrite the extract at `path` with `df`, sorted ascending by the SQL expressions in `sort_exprs`."""
    files.require_safe_to_overwrite(df.sparkSession, path)
    if sort_exprs:
        # Break ties with a row hash so that a skewed sort key is spread across many tasks.
        df = df.orderBy(*map(expr, sort_exprs), xxhash64(*df.columns))
    csv_writer(df, max_rows_per_file).csv(path, mode="overwrite")


def read_extract(
    spark: SparkSession,
    path: str,
    required_schema: StructType | str,
    allow_empty: bool = False,
) -> DataFrame:
    """Read the columns in `required_schema` by header name with their declared types, ignoring all others.

    Empty fields are read as null. A value that cannot be parsed as its type, or a file whose header
    differs from the others, fails the job that reads it.
    """
    if isinstance(required_schema, str):
        required_schema = StructType.fromDDL(required_schema)
    try:
        header = csv_reader(spark).csv(path).columns
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingExtractError(f"extract {path} does not exist") from error
    missing_cols = [name for name in required_schema.names if name not in header]
    if missing_cols:
        raise MissingColumnsError(
            f"extract {path} lacks the required columns {', '.join(missing_cols)}"
        )
    column_types = {field.name: field.dataType for field in required_schema}
    read_schema = StructType(
        [StructField(name, column_types.get(name, StringType())) for name in header]
    )
    df = (
        csv_reader(spark)
        .csv(path, read_schema, enforceSchema=False, mode="FAILFAST")
        .select(*required_schema.names)
    )
    if not allow_empty and df.isEmpty():
        raise EmptyExtractError(f"extract {path} has no data rows")
    return df


def inspect_extract(
    extract: DataFrame, sort_exprs: Sequence[str], amount_col: str | None = None
) -> DataFrame:
    """Summarize an extract in one row: `row_count`, `amount` (the sum of `amount_col`) and `out_of_order_rows`.

    Sort order is checked within each file, and between each file's first row and the previous file's last row.
    """
    keyed_rows = extract.select(
        input_file_name().alias("file"),
        monotonically_increasing_id().alias("line"),
        struct(*map(expr, sort_exprs)).alias("key"),
        expr(f"double({amount_col or 'NULL'}) AS amount"),
    )
    previous_key = lag("key").over(Window.partitionBy("file").orderBy("line"))
    file_stats = (
        keyed_rows.withColumn("misplaced", col("key") < previous_key)
        .groupBy("file")
        .agg(
            count("*").alias("rows"),
            F.sum("amount").alias("amount"),
            count_if("misplaced").alias("misplaced_rows"),
            min_by("key", "line").alias("first_key"),
            max_by("key", "line").alias("last_key"),
        )
    )
    is_file_out_of_order = col("first_key") < lag("last_key").over(
        Window.orderBy("file")
    )
    return file_stats.withColumn("starts_too_early", is_file_out_of_order).agg(
        total("rows").alias("row_count"),
        F.sum("amount").alias("amount"),
        (total("misplaced_rows") + count_if("starts_too_early")).alias(
            "out_of_order_rows"
        ),
    )
