"""Typed lookups in an event's `event_params` array.

The array can contain duplicate keys. Every lookup returns the maximum non-null value, so the result
does not depend on the order of the entries.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, get, when

from shoptrail.functions.tuning import isolate_codegen

ParamSpec = Mapping[str, Callable[[str], Column]]


def _max_param_value(key: str, field: str) -> Column:
    # After a descending sort, a key's first entry holds its maximum value. Unlike a higher-order function, this
    # supports codegen, and all lookups of the same type share a single sort per event.
    sorted_entries = (
        f"sort_array(arrays_zip(event_params.key, event_params.value.{field}), false)"
    )
    position = array_position(expr(f"{sorted_entries}.key"), key).cast("int")
    return get(expr(sorted_entries), position - 1)[field]


def int_param(key: str) -> Column:
    return isolate_codegen(_max_param_value(key, "int_value"))


def string_param(key: str) -> Column:
    return isolate_codegen(_max_param_value(key, "string_value"))


def int_or_digits_param(key: str) -> Column:
    """Look up an integer parameter that some clients send as a string. Non-integer strings yield null."""
    int_value = int_param(key)
    parsed_value = string_param(key).try_cast("long")
    # Unlike coalesce, this always evaluates both lookups, so subexpression elimination can share their sorts.
    return when(parsed_value.isNull() | int_value.isNotNull(), int_value).otherwise(
        parsed_value
    )
