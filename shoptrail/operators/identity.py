"""Identity stitching: resolve browsers to customers through consented account sign-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from shoptrail.functions.measures import total
from shoptrail.operators.components import connected_components
from shoptrail.operators.customers import customer_segment
from shoptrail.operators.skew import salted_join
from shoptrail.sources.scratch import materialize


def consented_links(sign_ins: DataFrame) -> DataFrame:
    """Return the (browser, account) pairs whose latest sign-in has consent."""
    return (
        sign_ins.dropna(subset=["user_pseudo_id", "account_id"])
        .groupBy("user_pseudo_id", "account_id")
        .agg(F.max(struct("signed_in_at", "sign_in_id", "consent")).alias("latest"))
        .filter("latest.consent")
        .drop("latest")
    )


def stitch_identities(sign_ins: DataFrame) -> DataFrame:
    """Map each linked browser to a customer, with that customer's browser and account counts.

    The customer ID is the smallest account ID in the connected component.
    """
    links = materialize(consented_links(sign_ins))
    # Represent each browser by its smallest account ID, so only the few shared browsers create edges between accounts.
    primary_accounts = materialize(
        links.groupBy("user_pseudo_id").agg(F.min("account_id").alias("node"))
    )
    edges = salted_join(links, primary_accounts, ["user_pseudo_id"]).filter(
        "account_id != node"
    )
    components = connected_components(edges.selectExpr("node AS a", "account_id AS b"))
    browsers = materialize(
        salted_join(primary_accounts, components, ["node"], "left").selectExpr(
            "user_pseudo_id", "coalesce(component, node) AS component"
        )
    )
    accounts = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("accounts")
    )
    customers = (
        browsers.groupBy("component")
        .agg(count("*").alias("browsers"))
        .join(accounts, "component", "left")
    )
    return salted_join(browsers, customers, ["component"]).selectExpr(
        "user_pseudo_id",
        "coalesce(smallest, component) AS customer_id",
        "browsers",
        "coalesce(accounts, 1) AS accounts",
    )


def stitched_customer_segments(orders: DataFrame, identities: DataFrame) -> DataFrame:
    """Summarize the repeat segments after identity stitching. An unlinked browser counts as its own customer."""
    purchasers = orders.groupBy("user_pseudo_id").agg(
        count("*").alias("transactions"),
        total("order_revenue_usd").alias("observed_revenue_usd"),
    )
    sales_totals = [
        F.sum(name).alias(name) for name in ("transactions", "observed_revenue_usd")
    ]
    customers = (
        purchasers.join(identities, "user_pseudo_id", "left")
        .groupBy("customer_id", when(isnull("customer_id"), col("user_pseudo_id")))
        .agg(count("*").alias("purchasing_browsers"), *sales_totals)
    )
    return customers.groupBy(
        customer_segment(col("transactions")).alias("customer_segment")
    ).agg(
        count("*").alias("customers"),
        F.sum("purchasing_browsers").alias("purchasing_browsers"),
        count_if(col("purchasing_browsers") > 1).alias("multi_browser_customers"),
        *sales_totals,
    )
