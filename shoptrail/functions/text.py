"""String normalization for tracking data."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace, substring_index, trim

NOT_SET = "(not set)"


def fill_not_set(column: str) -> Column:
    """Replace null and empty strings with the `NOT_SET` placeholder."""
    return expr(f"if({column} != '', {column}, '{NOT_SET}')")


def null_if_not_set(column: str) -> Column:
    """Replace empty strings and the `NOT_SET` placeholder with null."""
    return expr(f"if({column} IN ('', '{NOT_SET}'), NULL, {column})")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing whitespace and collapse internal whitespace to single spaces."""
    return trim(regexp_replace(text, r"[ \t\n\r\f]+", " "))


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)
