"""Publishing queries: the quality gate, CSV extracts and their manifest."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import quality
from shoptrail.operators.frames import union_with_label
from shoptrail.plans import build, publish
from shoptrail.queries.inputs import build_comparison_warehouses, shop
from shoptrail.sources import extracts, manifest, scratch
from shoptrail.window import DEFAULT_WINDOW, DateWindow

logger = logging.getLogger(__name__)

MERCHANDISING_COLUMNS = """
    item_name STRING, item_id STRING, item_brand STRING, item_category STRING, item_category2 STRING,
    event_date DATE, purchase_sessions BIGINT, units_purchased BIGINT, item_revenue_usd DOUBLE,
    view_to_cart_rate DOUBLE"""


def publish_gate(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
) -> DataFrame:
    """Build and audit the export without and with late events, publishing each only if it passes the quality gate."""
    warehouses = build_comparison_warehouses(spark, data_dir, window)
    destination = destination or scratch.create_scoped_scratch_dir(spark, "published")
    for name, warehouse in warehouses.items():
        try:
            publish.publish(warehouse, destination)
        except quality.QualityGateError as error:
            logger.error("build %s: %s", name, error)
    return union_with_label(
        "build_name",
        {
            name: quality.rank_audit_results(wh.read(build.AUDIT_TABLE))
            for name, wh in warehouses.items()
        },
    )


def export_extracts(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write the session fact table and six marts as sorted CSV extracts, and return statistics on the output."""
    output_dir = scratch.create_scoped_scratch_dir(spark, "extracts")
    tables = shop(spark, data_dir, window).keep_shared("mart_product_performance")
    extract_dfs = tables.named(publish.DETAIL_EXTRACTS)
    publish.export_extracts(extract_dfs, output_dir)
    return publish.describe_extracts(extract_dfs, output_dir)


def extract_manifest(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write all sixteen extracts and their manifest, and return each extract's row count, file count and checksums."""
    output_dir = scratch.create_scoped_scratch_dir(spark, "extracts")
    tables = shop(spark, data_dir, window).keep_shared("mart_product_performance")
    publish.export_extracts(tables.named(publish.EXTRACTS), output_dir)
    return manifest.summarize_manifest(
        manifest.write_manifest(spark, output_dir, window)
    )


def read_extract(
    spark: SparkSession, data_dir: str, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Export the product mart and read its merchandising columns back by name.

    If the extract is empty, log an error and return an empty DataFrame.
    """
    path = f"{scratch.create_scoped_scratch_dir(spark, 'extracts')}/mart_product_performance"
    extracts.write_extract(shop(spark, data_dir, window).mart_product_performance, path)
    try:
        return extracts.read_extract(spark, path, MERCHANDISING_COLUMNS)
    except extracts.EmptyExtractError as error:
        logger.error("%s", error)
        return scratch.empty_table(spark, MERCHANDISING_COLUMNS)
