"""Listing and catalog reports: price history across snapshots, snapshot diffs,
adoption, price spread, new-listing trends, sell-through, domain mismatches and
price anomaly screening."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import current_photo, in_sites, week_start
from shelfmart.operators.ranking import exact_median, middle_values, ratio
from shelfmart.sources import Sources


def snapshot_order(col: str = "photo_id") -> F.Column:
    """Sort key of snapshot labels: monthly labels ('201911', ...) in order, the current one last."""
    return F.when(F.col(col) == "TODATE", F.lit("999999")).otherwise(F.col(col))


def item_price_history(src: Sources, cfg: RunConfig) -> DataFrame:
    """Listing price per snapshot with the previous snapshot's price and relative change.

    The window is per listing, whose rows are its few snapshots.
    """
    rows = src.item_photos.filter(F.col("ite_current_price").isNotNull()).select(
        "ite_item_id", "sit_site_id", "photo_id", "ite_current_price").distinct()
    w = Window.partitionBy("ite_item_id", "sit_site_id").orderBy(snapshot_order(), "ite_current_price")
    out = rows.withColumn("prev_price", F.lag("ite_current_price").over(w))
    return out.withColumn("change", ratio(F.col("ite_current_price") - F.col("prev_price"), F.col("prev_price")))


SNAPSHOT_FIELDS = {"price": "ite_current_price", "status": "ite_status", "title": "ite_item_title",
                   "catalog_listing": "ite_catalog_listing"}


def listing_snapshot_diff(src: Sources, cfg: RunConfig, old_photo: str = "202001") -> DataFrame:
    """Per listing, what changed between the last monthly snapshot and the current one."""
    cols = ["ite_item_id", "sit_site_id", *SNAPSHOT_FIELDS.values()]
    snaps = src.item_photos.filter(F.col("photo_id").isin(old_photo, cfg.current_photo)).select(
        *cols, F.when(F.col("photo_id") == old_photo, F.lit("old")).otherwise(F.lit("new")).alias("_side")).distinct()
    agg = []
    for name, c in SNAPSHOT_FIELDS.items():
        value = F.struct(F.col(c).cast("string").alias("v"))  # a struct, so that the set keeps NULL as a member
        for side in ("old", "new"):
            agg.append(F.sort_array(F.collect_set(F.when(F.col("_side") == side, value))).alias(f"{name}_{side}"))
    agg += [F.max((F.col("_side") == "old").cast("int")).alias("_in_old"),
            F.max((F.col("_side") == "new").cast("int")).alias("_in_new")]
    per = snaps.groupBy("ite_item_id", "sit_site_id").agg(*agg)
    presence = per.filter((F.col("_in_old") == 0) | (F.col("_in_new") == 0)).select(
        "ite_item_id", "sit_site_id", F.when(F.col("_in_new") == 1, "added").otherwise("removed").alias("change"),
        F.lit(None).cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))
    both = per.filter((F.col("_in_old") == 1) & (F.col("_in_new") == 1))
    changes = both.select("ite_item_id", "sit_site_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("change"), F.col(f"{name}_old").alias("old_value"),
                 F.col(f"{name}_new").alias("new_value")) for name in SNAPSHOT_FIELDS])).alias("d")).select(
        "ite_item_id", "sit_site_id", "d.change", "d.old_value", "d.new_value").filter(
        F.col("old_value") != F.col("new_value"))
    for side in ("old_value", "new_value"):
        changes = changes.withColumn(side, F.array_join(
            F.transform(side, lambda value: F.coalesce(value["v"], F.lit(""))), "|"))
    return presence.unionByName(changes)


def catalog_adoption_snapshot(src: Sources, cfg: RunConfig) -> DataFrame:
    """Active current listings per site and domain, tied to a product, and catalog listings."""
    items = src.item_photos.filter(current_photo(cfg) & (F.col("ite_status") == "active"))
    per_item = items.groupBy("sit_site_id", "ite_dom_domain_id", "ite_item_id").agg(
        F.max(F.col("ctlg_prod_id").isNotNull().cast("int")).alias("_p"),
        F.max((F.col("ite_catalog_listing") == 1).cast("int")).alias("_c"))
    out = per_item.groupBy("sit_site_id", "ite_dom_domain_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count(F.when(F.col("_p") == 1, 1)).alias("with_product"),
        F.count(F.when(F.col("_c") == 1, 1)).alias("catalog_listings"))
    return out.withColumn("adoption", ratio(F.col("catalog_listings"), F.col("listings")))


def price_dispersion(src: Sources, cfg: RunConfig) -> DataFrame:
    """Listings, minimum, exact median and maximum current price per catalog product."""
    v = src.item_photos.filter(
        current_photo(cfg) & (F.col("ite_status") == "active") & F.col("ctlg_prod_id").isNotNull()
        & F.col("ite_current_price").isNotNull()).select(
        "sit_site_id", "ctlg_prod_id", "ite_item_id", "ite_current_price").distinct()
    stats = v.groupBy("sit_site_id", "ctlg_prod_id").agg(
        F.countDistinct("ite_item_id").alias("listings"), F.min("ite_current_price").alias("min_price"),
        F.max("ite_current_price").alias("max_price"))
    med = exact_median(v, ["sit_site_id", "ctlg_prod_id"], "ite_current_price", "median_price")
    return stats.join(med, ["sit_site_id", "ctlg_prod_id"]).select(
        "sit_site_id", "ctlg_prod_id", "listings", "min_price", "median_price", "max_price")


def new_listings_trend(src: Sources, cfg: RunConfig) -> DataFrame:
    """New current listings per reported site and day since the history start, with a
    trailing 7-day average (each day's count is spread to the next six days by a
    generator, not a window, so no partition holds a whole site)."""
    first, last = cfg.history_start, cfg.yesterday
    items = src.item_photos.filter(
        current_photo(cfg) & in_sites(cfg)
        & F.col("ite_auction_start").between(F.lit(first - dt.timedelta(days=6)), F.lit(last)))
    daily = items.groupBy("sit_site_id", F.col("ite_auction_start").alias("day")).agg(
        F.countDistinct("ite_item_id").alias("nol"))
    spread = daily.select("sit_site_id", "nol", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("tim_day"))
    trailing = spread.groupBy("sit_site_id", "tim_day").agg(F.sum("nol").alias("_sum7"))
    spark = src.spark
    grid = spark.createDataFrame([(s,) for s in cfg.sites], "sit_site_id string").select(
        "sit_site_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("tim_day"))
    out = grid.join(daily.withColumnRenamed("day", "tim_day"), ["sit_site_id", "tim_day"], "left").join(
        trailing, ["sit_site_id", "tim_day"], "left")
    return out.select("tim_day", "sit_site_id", F.coalesce(F.col("nol"), F.lit(0)).cast("bigint").alias("nol"),
                      (F.coalesce(F.col("_sum7"), F.lit(0)) / F.lit(7.0)).alias("avg_7d"))


def listing_sell_through(src: Sources, cfg: RunConfig, window_days: int = 7) -> DataFrame:
    """Share of new listings per site and start week with a counted sale within 7 days."""
    starts = src.item_photos.filter(
        current_photo(cfg) & F.col("ite_auction_start").between(F.lit(cfg.history_start),
                                                                 F.lit(cfg.days_back(window_days + 1)))
    ).select("ite_item_id", "sit_site_id", "ite_auction_start").distinct()
    sales = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1)).select(
        F.col("ite_item_id").alias("_s_item"), F.col("sit_site_id").alias("_s_site"),
        F.col("tim_day_winning_date").alias("_s_day")).distinct()
    sold = starts.join(sales, (starts["ite_item_id"] == sales["_s_item"]) & (starts["sit_site_id"] == sales["_s_site"])
                       & F.col("_s_day").between(F.col("ite_auction_start"),
                                                 F.date_add("ite_auction_start", window_days)), "left_semi")
    flagged = starts.join(sold.withColumn("_sold", F.lit(1)), ["ite_item_id", "sit_site_id", "ite_auction_start"], "left")
    out = flagged.groupBy("sit_site_id", week_start("ite_auction_start").alias("week")).agg(
        F.count(F.lit(1)).alias("listings"), F.count("_sold").alias("sold"))
    return out.withColumn("sell_through", ratio(F.col("sold"), F.col("listings")))


def domain_mismatch_report(src: Sources, cfg: RunConfig) -> DataFrame:
    """Products whose status row names another domain than their catalog row."""
    st = src.product_status.select("prd_product_id", "sit_site_id", F.col("dom_domain_id").alias("status_domain"),
                                   "status")
    cat = src.catalog_products.select("prd_product_id", "sit_site_id", F.col("dom_domain_id").alias("catalog_domain"))
    j = st.join(cat, ["prd_product_id", "sit_site_id"], "inner")
    return j.filter(~F.col("status_domain").eqNullSafe(F.col("catalog_domain"))).select(
        "sit_site_id", "prd_product_id", "status_domain", "catalog_domain", "status").distinct()


def price_anomaly_flags(src: Sources, cfg: RunConfig, min_lines: int = 5, factor: int = 3) -> DataFrame:
    """Month's sale lines priced above factor × or below 1/factor × their product's median.

    Prices are compared as exact decimals: one of exactly factor × the median isn't flagged.
    """
    lines = src.bids.filter(
        current_photo(cfg) & F.col("tim_day_winning_date").between(F.lit(cfg.days_back(cfg.sales_days)),
                                                                    F.lit(cfg.yesterday))
        & F.col("ctlg_prod_id").isNotNull() & F.col("bid_base_current_price").isNotNull()).select(
        "bid_id", "sit_site_id", "ctlg_prod_id", "bid_base_current_price")
    counts = lines.groupBy("sit_site_id", "ctlg_prod_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= min_lines)
    med = middle_values(lines.join(counts.select("sit_site_id", "ctlg_prod_id"), ["sit_site_id", "ctlg_prod_id"],
                                   "left_semi"), ["sit_site_id", "ctlg_prod_id"], "bid_base_current_price")
    j = lines.join(med.withColumn("_twice", F.col("low") + F.col("high")), ["sit_site_id", "ctlg_prod_id"], "inner")
    price = F.col("bid_base_current_price")
    flagged = j.filter((price * 2 > F.col("_twice") * factor) | (price * 2 * factor < F.col("_twice"))).withColumn(
        "median_price", F.col("_twice").cast("double") / 2)
    return flagged.select("bid_id", "sit_site_id", "ctlg_prod_id", "bid_base_current_price", "median_price",
                          ratio(price, F.col("median_price")).alias("ratio"))
