"""Per-customer reconciliation of the orders feed to detect dropped and duplicated orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from millrace.plans.orders.feed import FeedTables


def reconcile_feed(tables: FeedTables) -> DataFrame:
    """Return row, order and message counts and totals per customer ID. Null IDs share one row.

    Orders are pre-aggregated by order ID to reduce skew from customers with many orders. The two
    tables are then unioned rather than joined, so one partial aggregation handles both.
    """
    per_order = tables.orders.groupBy("customer_id", "sales_order_id").agg(
        count("*").alias("copies"), F.sum("total_due").alias("total_due")
    )
    unioned_df = per_order.unionByName(
        tables.customers.select("customer_id"), allowMissingColumns=True
    )
    per_customer = unioned_df.groupBy("customer_id").agg(
        count_if(isnull("copies")).alias("customer_rows"),
        coalesce(F.sum("copies"), lit(0)).alias("order_rows"),
        count("sales_order_id").alias("distinct_orders"),
        F.sum("total_due").cast("decimal(24,2)").alias("total_due"),
    )

    has_null_id = isnull("customer_id")
    customer_rows = col("customer_rows")
    order_rows = col("order_rows")
    status = (
        when(has_null_id, "null_id")
        .when(order_rows == 0, "no_orders")
        .when(customer_rows == 0, "unknown_customer")
        .when(customer_rows > 1, "repeated_customer")
        .when(order_rows > col("distinct_orders"), "repeated_orders")
        .otherwise("ok")
    )
    return per_customer.select(
        "customer_id",
        status.alias("status"),
        *per_customer.columns[1:],
        when(has_null_id, 0)
        .otherwise(customer_rows * order_rows)
        .alias("message_count"),
    )
