"""Stored forms of the flattened order documents, and what they hold per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.sources import Sources
from shelfmart.sources.flatten import ORDER_COLUMNS, PAYMENT_COLUMNS, distinct_orders, order_table
from shelfmart.sources.schemas import PAYMENT, PURCHASE_ORDERS


def write_orders_and_payments(spark: SparkSession, root: str, orders_out: str, payments_out: str) -> None:
    """Write one row per order, and one per order and element of its payments, partitioned by their move date.

    Equal elements of an order are all kept. Both tables are replaced as a whole, so dates
    without payments any more are gone.
    """
    src = Sources(spark, root)
    order_table(src).write.mode("overwrite").parquet(orders_out)
    pays = distinct_orders(src).select(*ORDER_COLUMNS, F.explode("payments").alias("p")).select(
        *ORDER_COLUMNS, *[f"p.{c}" for c in PAYMENT_COLUMNS if c != "pay_move_date"], "p.pay_move_date")
    pays.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pay_move_date").parquet(payments_out)


def stored_orders_and_payments(spark: SparkSession, orders_out: str, payments_out: str) -> DataFrame:
    """Per day and site, the orders created and the payments that moved, read from the stored tables."""
    types = {f.name: f.dataType.simpleString() for f in [*PURCHASE_ORDERS, *PAYMENT]}
    orders, pays = (spark.read.schema(", ".join(f"{c} {types[c]}" for c in columns)).parquet(path) for columns, path in (
        (ORDER_COLUMNS, orders_out), ([*ORDER_COLUMNS, *PAYMENT_COLUMNS], payments_out)))
    created = orders.groupBy(F.col("odr_created_dt").alias("tim_day"), "sit_site_id").agg(F.count(F.lit(1)).alias("orders_created"))
    per_order = pays.groupBy(F.col("pay_move_date").alias("tim_day"), "sit_site_id", "odr_order_id").agg(
        F.count(F.lit(1)).alias("payments"), *[F.count_if(F.col("pay_status_id") == s).alias(s) for s in ("approved", "refunded")])
    moved = per_order.withColumn("orders_with_payment", F.lit(1)).drop("odr_order_id")
    counts = ["orders_created", "payments", "orders_with_payment", "approved", "refunded"]
    return created.unionByName(moved, allowMissingColumns=True).groupBy("tim_day", "sit_site_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
