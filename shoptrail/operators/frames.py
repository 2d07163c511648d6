"""Helpers for combining DataFrames without a join."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending `label_column` with the name of each row's source table."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(label_column), "*") for name, df in tables.items()),
    )


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), totals)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
