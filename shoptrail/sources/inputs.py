"""Input table schemas and readers. Undeclared columns and nested fields are never read."""

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = """
    event_date STRING,
    event_timestamp BIGINT,
    event_name STRING,
    event_previous_timestamp BIGINT,
    event_bundle_sequence_id BIGINT,
    user_pseudo_id STRING,
    platform STRING,
    event_params ARRAY<STRUCT<key STRING, value STRUCT<string_value STRING, int_value BIGINT>>>,
    device STRUCT<category STRING, operating_system STRING, web_info STRUCT<browser STRING>>,
    geo STRUCT<country STRING, region STRING>,
    traffic_source STRUCT<source STRING, medium STRING, name STRING>,
    ecommerce STRUCT<
        transaction_id STRING, purchase_revenue_in_usd DOUBLE, refund_value_in_usd DOUBLE,
        total_item_quantity BIGINT, unique_items BIGINT>,
    items ARRAY<STRUCT<
        item_id STRING, item_name STRING, item_brand STRING, item_variant STRING, item_category STRING,
        item_category2 STRING, item_category3 STRING, item_category4 STRING, item_category5 STRING,
        price_in_usd DOUBLE, price DOUBLE, quantity BIGINT, item_revenue_in_usd DOUBLE, item_revenue DOUBLE>>
"""

INPUT_SCHEMAS = {
    "web_events": EVENT_SCHEMA,
    "late_events": f"{EVENT_SCHEMA}, delivered_at TIMESTAMP",
    "event_feed": "line_id BIGINT, file_name STRING, payload STRING",
    "order_ledger": """
        entry_id BIGINT, order_id BIGINT, transaction_id STRING, user_pseudo_id STRING, order_status STRING,
        amount_usd DECIMAL(12, 2), refunded_usd DECIMAL(12, 2), changed_at TIMESTAMP""",
    "sign_ins": """
        sign_in_id BIGINT, user_pseudo_id STRING, account_id BIGINT, consent BOOLEAN, signed_in_at TIMESTAMP""",
    "ad_spend": """
        ad_id BIGINT, spend_date DATE, ad_source STRING, ad_medium STRING, ad_campaign STRING,
        impressions BIGINT, cost_usd DECIMAL(12, 2), reported_at TIMESTAMP""",
    "channel_rules": """
        rule_id BIGINT, rule_priority BIGINT, match_field STRING, match_kind STRING, match_text STRING,
        channel STRING""",
    "dashboard_filters": """
        filter_id BIGINT, filter_name STRING, start_date DATE, end_date DATE, channels ARRAY<STRING>,
        devices ARRAY<STRING>, countries ARRAY<STRING>, user_types ARRAY<STRING>,
        item_categories ARRAY<STRING>""",
    "funnel_specs": "funnel_name STRING, stages ARRAY<STRING>",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet at `path` with the named input table's schema. Use `web_events` for a directory of daily shards."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, input_path(data_dir, table), table)


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than there are cores. If so, it is also cheap to shuffle."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
