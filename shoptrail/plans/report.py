"""Write job results as reports alongside the warehouse tables, and log them."""

import logging
from collections.abc import Iterator, Mapping
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

from shoptrail.plans.parallel import run_concurrently
from shoptrail.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PAGE_ROWS = 500


def pages(df: DataFrame) -> Iterator[str]:
    """Yield the entire DataFrame as pages of text, fetching one partition at a time."""
    rows = df.toLocalIterator()
    page = list(islice(rows, PAGE_ROWS))
    if not page:
        yield "(no rows)"
    while page:
        yield pd.DataFrame(page, columns=df.columns, dtype=object).to_string(
            index=False
        )
        page = list(islice(rows, PAGE_ROWS))


def log_table(title: str, df: DataFrame) -> None:
    """Log a DataFrame's rows. The DataFrame is not evaluated if INFO logging is disabled."""
    for page in pages(df) if logger.isEnabledFor(logging.INFO) else ():
        logger.info("%s\n%s", title, page)


def get_report_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the nested warehouse that holds this warehouse's reports, with one table named after each report."""
    return Warehouse(warehouse.spark, location=f"{warehouse.location}/reports")


def report(
    warehouse: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the full reports concurrently, log each with its location, and return the stored DataFrames."""
    report_warehouse = get_report_warehouse(warehouse)
    stored_reports = run_concurrently(
        warehouse.spark,
        lambda name: report_warehouse.replace(name, reports[name]),
        reports,
    )
    for name, df in stored_reports.items():
        log_table(f"{name}, stored in {report_warehouse.address(name)}", df)
    return stored_reports
