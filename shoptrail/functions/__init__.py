"""Reusable column expressions that define each business rule once, using only Spark built-in functions."""
