"""E-commerce clickstream analytics on Spark: sessions, orders, funnels, data marts and a data quality gate."""

from shoptrail.window import DEFAULT_WINDOW, DateWindow

__all__ = ["DEFAULT_WINDOW", "DateWindow"]
