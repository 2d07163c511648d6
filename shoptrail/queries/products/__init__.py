"""Product and category queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audience, products
from shoptrail.queries.inputs import shop, stored
from shoptrail.sources.warehouse import Warehouse
from shoptrail.window import DEFAULT_WINDOW, DateWindow


def govern_item_purchases(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return item events with purchase lines deduplicated by order and item list position."""
    return shop(spark, data_dir, window, warehouse).governed_items


def mart_product_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each product's daily views, carts and purchases, with units, revenue and rates."""
    return stored("mart_product_performance", spark, data_dir, window, warehouse)


def top_products(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the top 25 products by revenue, each with its latest category."""
    return shop(spark, data_dir, window, warehouse).top_products


def category_performance(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Roll up views, cart activity and sales by subcategory, by category and overall."""
    return products.category_performance(
        shop(spark, data_dir, window, warehouse).governed_items
    )


def item_identifier_continuity(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Check whether each product has the same item IDs in its view and purchase events."""
    return products.item_identifier_continuity(
        shop(spark, data_dir, window, warehouse).governed_items
    )


def remarketing_audiences(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write each user's saved cart, products to buy again and recently viewed products, most recent first."""
    audiences = audience.remarketing_audiences(
        shop(spark, data_dir, window, warehouse).governed_items
    )
    return (warehouse or Warehouse.temporary(spark)).replace(
        "remarketing_audiences", audiences
    )
