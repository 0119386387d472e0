"""Flattening of the nested sources: orders with their payment lists, sellers with
their managed-portfolio stints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.sources.tables import Sources

ORDER_COLUMNS = ["odr_order_id", "sit_site_id", "odr_created_dt", "odr_status_id", "odr_cancel_cause_id"]
PAYMENT_COLUMNS = ["pay_payment_id", "pay_move_date", "pay_status_id"]
FAR_FUTURE = "9999-12-31"


def distinct_orders(src: Sources) -> DataFrame:
    """Order rows with exact copies removed (a re-delivered order is an identical row)."""
    return src.purchase_orders.dropDuplicates()


def orders_payments_flatten(src: Sources) -> DataFrame:
    """One row per order and payment element; an order without payments keeps one row."""
    o = distinct_orders(src).select(*ORDER_COLUMNS, F.explode_outer("payments").alias("p"))
    return o.select(*ORDER_COLUMNS, *[F.col(f"p.{c}").alias(c) for c in PAYMENT_COLUMNS])


def order_table(src: Sources) -> DataFrame:
    """One row per order id (copies are identical), without the payment list."""
    return distinct_orders(src).select(*ORDER_COLUMNS, "odr_last_updated").dropDuplicates(["odr_order_id"])


def portfolio_stints(src: Sources) -> DataFrame:
    """Managed-portfolio stints as validity intervals, flagging open and overlapping ones.

    Two stints of one seller and store overlap when they share a day (an open end
    is unbounded). Sorted by start, a stint overlaps another exactly when an
    earlier one ends on or after its start, or a later one starts on or before its
    end; both tests are running extremes over the seller's few stints.
    """
    s = src.sellers.select("cus_cust_id", "sit_site_id", F.explode("portfolio").alias("p")).select(
        "cus_cust_id", "sit_site_id", *[F.col(f"p.{c}").alias(c) for c in (
            "ite_official_store_id", "fecha_desde", "fecha_hasta", "asesor", "asesor_id", "tipofoco")])
    end = F.coalesce(F.col("fecha_hasta"), F.lit(FAR_FUTURE).cast("date"))
    s = s.withColumn("_end", end).withColumn("_uid", F.monotonically_increasing_id())
    order = Window.partitionBy("cus_cust_id", "ite_official_store_id").orderBy("fecha_desde", "_end", "_uid")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)
    s = s.withColumn("_prev_end", F.max("_end").over(before)).withColumn("_next_start", F.min("fecha_desde").over(after))
    overlaps = (F.coalesce(F.col("_prev_end") >= F.col("fecha_desde"), F.lit(False))
                | F.coalesce(F.col("_next_start") <= F.col("_end"), F.lit(False)))
    return s.select("cus_cust_id", "sit_site_id", "ite_official_store_id", "fecha_desde", "fecha_hasta", "asesor",
                    "asesor_id", "tipofoco", F.col("fecha_hasta").isNull().alias("is_current"),
                    overlaps.alias("overlaps"))
