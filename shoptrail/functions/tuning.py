"""Performance wrappers that make an expensive expression cheaper to evaluate without changing its value."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, greatest


def isolate_codegen(expr: Column) -> Column:
    """Move a large expression out of the single Java method that Spark generates for a projection.

    The JVM takes many seconds to JIT-compile a large method and runs it slowly until then. Repeating the
    expression triggers subexpression elimination, which evaluates it once in a separate, small method.
    """
    return greatest(expr, expr)


def prevent_filter_pushdown(expr: Column | str) -> Column:
    """Prevent downstream filters from being pushed below an expression, which would evaluate it twice.

    Filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))
