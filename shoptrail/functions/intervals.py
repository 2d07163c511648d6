"""Normal-approximation confidence intervals for the difference of two proportions."""

from pyspark.sql import Column
from pyspark.sql.functions import sqrt

Z_95 = 1.96


def unpooled_standard_error(
    rate_a: Column, size_a: Column, rate_b: Column, size_b: Column
) -> Column:
    return sqrt(rate_a * (1 - rate_a) / size_a + rate_b * (1 - rate_b) / size_b)


def interval(
    estimate: Column, standard_error: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper confidence bounds. They are not clipped to the valid range of a rate."""
    return estimate - z * standard_error, estimate + z * standard_error
