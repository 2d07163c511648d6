"""Ready-to-run queries, grouped by topic.

Each query takes a SparkSession and a directory of input tables, and returns a DataFrame. Most also accept a date
window and a warehouse. If the warehouse was built for that window, they read its tables instead of the raw
events. Any output is written to the warehouse, or otherwise to the scratch directory.

Each query has a `.sql` file of the same name with the equivalent DuckDB SQL. The tests compare their results.
"""
