"""Figures aligned to a start of their own instead of the calendar: sales around the day a
listing opts in or gets a catalog copy, and post-sale cases by the age of their orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import TOTAL_MONEY, current_photo, in_sites, sale_value, tm_sale, week_start
from shelfmart.operators.nearest import nearest_values
from shelfmart.plans.cancellations import CANCELLATION, CLAIM, SUPPORT
from shelfmart.plans.cohort import cohort_items
from shelfmart.sources import Sources

DAYS_AROUND = 14
OLDEST_CASE = 90


def optin_sales_effect(src: Sources, cfg: RunConfig) -> DataFrame:
    """Units and GMV per site on each of the 14 days before and after listings start competing in the buy box.

    A listing takes part if it was known before its start, and if all 29 days lie in the
    stored history. The sales of its catalog listings are apart; each pair of listings counts once,
    however many links it has.
    """
    days = dt.timedelta(days=DAYS_AROUND)
    starts = src.optin_history.groupBy("ite_item_id", "sit_site_id").agg(
        F.min("tim_day").alias("known"), F.min(F.when(F.col("ite_var_opt_competing") == 1, F.col("tim_day"))).alias("start"))
    starts = starts.filter((F.col("known") < F.col("start")) & F.col("start").between(
        F.lit(cfg.history_start + days), F.lit(cfg.yesterday - days)))
    links = src.item_links.filter(F.col("catalog_item_id") != F.col("ite_item_id")).select(
        "sit_site_id", "ite_item_id", "catalog_item_id").distinct()
    sold = starts.select("sit_site_id", "ite_item_id", "start", F.lit(False).alias("linked")).unionByName(
        links.join(starts, ["sit_site_id", "ite_item_id"]).select(
            "sit_site_id", F.col("catalog_item_id").alias("ite_item_id"), "start", F.lit(True).alias("linked")))
    sales = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & F.col("tim_day_winning_date").between(
        F.lit(cfg.history_start), F.lit(cfg.yesterday))).groupBy("sit_site_id", "ite_item_id", "tim_day_winning_date").agg(
        F.sum("bid_quantity_ok").alias("si"), F.sum(sale_value()).alias("gmv"))
    offset = F.datediff("tim_day_winning_date", "start")
    found = sold.join(sales, ["sit_site_id", "ite_item_id"]).withColumn("day_offset", offset).filter(
        F.abs("day_offset") <= DAYS_AROUND).groupBy("sit_site_id", "day_offset").agg(*[
            F.sum(F.when(F.col("linked") == linked, F.col(c))).alias(c + name)
            for linked, name in ((False, ""), (True, "_linked")) for c in ("si", "gmv")])
    grid = starts.groupBy("sit_site_id").agg(F.count(F.lit(1)).alias("listings")).withColumn(
        "day_offset", F.explode(F.sequence(F.lit(-DAYS_AROUND), F.lit(DAYS_AROUND))))
    return grid.join(found, ["sit_site_id", "day_offset"], "left").select(
        "sit_site_id", "day_offset", "listings",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint" if c.startswith("si") else TOTAL_MONEY).alias(c)
          for c in ("si", "gmv", "si_linked", "gmv_linked")])


def case_development(src: Sources, cfg: RunConfig) -> DataFrame:
    """How many cases of each type the orders of a week have by age, in days since the order.

    An age is reported once every order of the week has reached it, whether cases came then or not.
    """
    orders = src.purchase_orders.select("odr_order_id", "sit_site_id", "odr_created_dt").dropDuplicates(["odr_order_id"])
    orders = orders.withColumn("week", week_start("odr_created_dt"))
    group = ["sit_site_id", "week", "case_type"]
    age = F.greatest(F.datediff(F.to_date("case_created_dttm"), "odr_created_dt"), F.lit(0))  # a case may be dated before its order
    cases = src.order_cases.withColumnRenamed("ord_order_id", "odr_order_id").join(orders, ["odr_order_id", "sit_site_id"])
    per_order = cases.withColumn("age", age).groupBy(*group, "odr_order_id", "age").agg(F.count(F.lit(1)).alias("cases"))
    first = F.min("age").over(Window.partitionBy(*group, "odr_order_id")) == F.col("age")
    new = per_order.withColumn("hit", first.cast("int")).groupBy(*group, "age").agg(
        F.sum("cases").alias("cases"), F.sum("hit").alias("hit"))
    oldest = F.least(F.datediff(F.lit(cfg.run_date), "week") - 7, F.lit(OLDEST_CASE))
    grid = orders.groupBy("sit_site_id", "week").agg(F.count(F.lit(1)).alias("orders")).withColumn("oldest", oldest).filter("oldest >= 0")
    grid = grid.withColumn("case_type", F.explode(F.array(*map(F.lit, (CANCELLATION, SUPPORT, CLAIM))))).withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("oldest"))))
    so_far = Window.partitionBy(*group).orderBy("age")
    out = grid.join(new, [*group, "age"], "left")
    for name, column in (("cases", "cases"), ("orders_hit", "hit")):
        out = out.withColumn(name, F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast("bigint"))
    return out.select(*group, "age", "orders", "cases", "orders_hit", (F.col("orders_hit") / F.col("orders")).alias("rate"))


def cohort_control_effect(src: Sources, cfg: RunConfig) -> DataFrame:
    """GMV that listings gained after getting a catalog copy, against similar listings left alone.

    A listing's two weeks after its first copy started, with those of its copies, are compared with the two
    weeks before. Its controls are the unlinked listings of the site with the nearest GMV before, over the same days.
    """
    copies = cohort_items(src, cfg).select("sit_site_id", F.col("ite_item_id").alias("catalog_item_id"), "ite_auction_start")
    linked = src.item_links.select("sit_site_id", "catalog_item_id", "ite_item_id").distinct().join(copies, ["sit_site_id", "catalog_item_id"])
    listing = ["sit_site_id", "ite_item_id"]
    treated = linked.groupBy(*listing).agg(F.min("ite_auction_start").alias("start"), F.collect_set("catalog_item_id").alias("copies")).filter(
        F.col("start") <= F.lit(cfg.days_back(DAYS_AROUND)))
    sales = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & tm_sale(cfg) & in_sites(cfg) & F.col(
        "tim_day_winning_date").between(F.lit(cfg.cohort_start - dt.timedelta(days=DAYS_AROUND)), F.lit(cfg.yesterday))).groupBy(
        *listing, "tim_day_winning_date").agg(F.sum(sale_value()).cast(TOTAL_MONEY).alias("gmv"))
    offset = F.datediff("tim_day_winning_date", "start")
    zero = F.lit(0).cast(TOTAL_MONEY)

    def gmv_in(first: int, last: int, name: str, also=F.lit(True)):
        return F.coalesce(F.sum(F.when(offset.between(first, last) & also, F.col("gmv"))), zero).cast(TOTAL_MONEY).alias(name)

    before, after = (-DAYS_AROUND, -1, "gmv_before"), (0, DAYS_AROUND - 1, "gmv_after")
    members = treated.select("sit_site_id", F.col("ite_item_id").alias("original"), "start", F.explode(
        F.array_union(F.array("ite_item_id"), "copies")).alias("ite_item_id"))
    own = F.col("ite_item_id") == F.col("original")
    gained = members.join(sales, listing).groupBy("sit_site_id", "original", "start").agg(gmv_in(*before, own), gmv_in(*after)).filter(
        "gmv_before > 0")

    named = src.item_links.select("sit_site_id", F.explode(F.array("catalog_item_id", "ite_item_id")).alias("ite_item_id"))
    starts = treated.groupBy("sit_site_id").agg(F.collect_set("start").alias("starts"))  # a row per reported site, a start per day
    around = F.explode(F.filter("starts", lambda s: F.datediff("tim_day_winning_date", s).between(-DAYS_AROUND, DAYS_AROUND - 1)))
    alone = sales.join(named, listing, "left_anti").join(F.broadcast(starts), "sit_site_id").withColumn("start", around).groupBy(
        *listing, "start").agg(gmv_in(*before), gmv_in(*after)).filter("gmv_before > 0")
    group = ["sit_site_id", "start"]
    alike = alone.groupBy(*group, F.col("gmv_before").alias("nearest")).agg(F.count(F.lit(1)).alias("n"), F.sum("gmv_after").alias("after"))
    controls = nearest_values(gained, alone, group, "gmv_before").join(alike, [*group, "nearest"]).groupBy(*group, "gmv_before").agg(
        F.sum("n").alias("controls"), (F.sum(F.col("nearest").cast("double") * F.col("n")) / F.sum("n")).alias("control_before"),
        (F.sum("after").cast("double") / F.sum("n")).alias("control_after"))
    gain = (F.col("gmv_after") - F.col("gmv_before")).cast("double")
    return gained.join(controls, [*group, "gmv_before"], "left").select(
        "sit_site_id", F.col("original").alias("ite_item_id"), "start", "gmv_before", "gmv_after",
        F.coalesce("controls", F.lit(0)).cast("bigint").alias("controls"), "control_before", "control_after",
        (gain - (F.col("control_after") - F.col("control_before"))).alias("effect"))
