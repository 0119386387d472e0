"""Data-quality and profiling reports over the raw sources: rule violations, key
profiles, repeated and multi-snapshot sale lines, late loads, contradictory orders
and payment outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import product_key
from shelfmart.sources import Sources
from shelfmart.sources.flatten import distinct_orders


def _check_rows(table: str, checks: dict[str, F.Column], df: DataFrame) -> DataFrame:
    """One aggregate pass over ``df`` counting rows breaking each check."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                 F.col(name).cast("bigint").alias("violations"), F.col("_rows").cast("bigint").alias("table_rows"))
        for name in checks])).alias("r")).select("r.*")


def _repeat_count(table: str, name: str, df: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """rows − distinct rows (over ``key_cols`` or all columns)."""
    keyed = df.select(*(key_cols or df.columns))
    counted = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct")).select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
        (F.col("rows") - F.col("distinct")).cast("bigint").alias("violations"), F.col("rows").cast("bigint").alias(
            "table_rows"))


def source_quality_report(src: Sources, cfg: RunConfig) -> DataFrame:
    """Counts of rows breaking each fixed data-quality rule of the sources."""
    bids = src.bids
    orders = src.purchase_orders.select(F.col("odr_order_id").alias("_o")).distinct()
    b = bids.join(orders, bids["ord_order_id"] == orders["_o"], "left")
    key = F.concat(F.col("sit_site_id"), F.col("ctlg_prod_id").cast("string"))
    bid_checks = _check_rows("bids", {
        "null_domain": F.col("dom_domain_id").isNull(),
        "product_string_mismatch": F.col("ctlg_prod_id").isNotNull() & (
            F.col("ite_catalog_product_id_str").isNull() | (F.col("ite_catalog_product_id_str") != key)),
        "late_load": F.datediff(F.to_date("aud_ins_dttm"), F.col("tim_day_winning_date")) > 1,
        "orphan_order": F.col("_o").isNull(),
    }, b)
    bid_repeats = _repeat_count("bids", "exact_repeat", bids)

    photos = src.item_photos
    current = photos.filter(F.col("photo_id") == cfg.current_photo).select(F.col("ite_item_id").alias("_cur")).distinct()
    p = photos.join(current, photos["ite_item_id"] == current["_cur"], "left")
    photo_checks = _check_rows("item_photos", {"no_current_photo": F.col("_cur").isNull()}, p)

    cat = src.catalog_products
    cat_keys = cat.select(product_key().alias("_key")).distinct()
    c = cat.join(cat_keys, cat["prd_parent_id"] == cat_keys["_key"], "left")
    cat_checks = _check_rows("catalog_products", {
        "dangling_parent": F.col("prd_parent_id").isNotNull() & F.col("_key").isNull()}, c)
    cat_dups = _repeat_count("catalog_products", "duplicate_key", cat, ["prd_product_id", "sit_site_id"])

    st = src.product_status
    cat_ids = cat.select(F.col("prd_product_id").alias("_cp"), F.col("sit_site_id").alias("_cs")).distinct()
    s = st.join(cat_ids, (st["prd_product_id"] == cat_ids["_cp"]) & (st["sit_site_id"] == cat_ids["_cs"]), "left")
    status_checks = _check_rows("product_status", {"orphan_product": F.col("_cp").isNull()}, s)
    status_dups = _repeat_count("product_status", "duplicate_key", st, ["prd_product_id", "sit_site_id"])

    cases = src.order_cases
    order_sites = src.purchase_orders.groupBy(F.col("odr_order_id").alias("_oo")).agg(
        F.collect_set("sit_site_id").alias("_sites"))
    x = cases.join(order_sites, cases["ord_order_id"] == order_sites["_oo"], "left")
    case_checks = _check_rows("order_cases", {
        "site_mismatch": F.col("_oo").isNotNull() & ~F.array_contains(F.col("_sites"), F.col("sit_site_id"))}, x)

    ll_checks = _check_rows("live_listings", {
        "catalog_over_total": F.col("livelistings_catalog") > F.col("livelistings")}, src.live_listings)
    parts = [bid_checks, bid_repeats, photo_checks, cat_checks, cat_dups, status_checks, status_dups, case_checks,
             ll_checks]
    return reduce(DataFrame.unionByName, parts)


KEY_GROUPS = [
    ("catalog_products", ["sit_site_id", "prd_product_id"]),
    ("product_status", ["sit_site_id", "prd_product_id"]),
    ("bids", ["sit_site_id", "dom_domain_id", "ctlg_prod_id"]),
    ("bids", ["cus_cust_id_sel"]),
    ("live_listings", ["sit_site_id", "ctlg_prod_id", "dom_domain_id"]),
    ("item_photos", ["ite_item_id", "photo_id"]),
    ("order_cases", ["ord_order_id", "sit_site_id"]),
    ("purchase_orders", ["odr_order_id"]),
]


def profile_keys(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Rows, rows with a NULL key part, distinct key tuples (NULL a value) and the largest fan-out."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count(F.lit(1)).alias("distinct_values"), F.max("_n").cast("bigint").alias("max_rows_per_value"),
    ).select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_group"), "rows", "null_rows",
             "distinct_values", "max_rows_per_value")


def key_profile(src: Sources, cfg: RunConfig) -> DataFrame:
    """Profile of the join keys the marts use."""
    return reduce(DataFrame.unionByName, [profile_keys(src.table(t), t, cols) for t, cols in KEY_GROUPS])


def duplicate_line_report(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per sale day and snapshot: rows, distinct rows, repeats and lines also seen in another snapshot."""
    bids = src.bids
    exact = bids.groupBy(*bids.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_day = exact.groupBy("tim_day_winning_date", "photo_id").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    multi = bids.groupBy("bid_id").agg(F.countDistinct("photo_id").alias("_photos")).filter(F.col("_photos") > 1)
    lines = bids.select("tim_day_winning_date", "photo_id", "bid_id").distinct().join(multi.select("bid_id"), "bid_id",
                                                                                      "left_semi")
    multi_counts = lines.groupBy("tim_day_winning_date", "photo_id").agg(F.count(F.lit(1)).alias("multi_photo_lines"))
    out = per_day.join(multi_counts, ["tim_day_winning_date", "photo_id"], "left")
    return out.select("tim_day_winning_date", "photo_id", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      F.coalesce(F.col("multi_photo_lines"), F.lit(0)).cast("bigint").alias("multi_photo_lines"))


def late_arrival_report(src: Sources, cfg: RunConfig, late_after_days: int = 1) -> DataFrame:
    """Per sale day: rows, rows loaded more than a day late, the largest lag and the late share."""
    lag = F.datediff(F.to_date("aud_ins_dttm"), F.col("tim_day_winning_date"))
    out = src.bids.groupBy("tim_day_winning_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def order_status_consistency(src: Sources, cfg: RunConfig) -> DataFrame:
    """Orders whose status, cancellation cases and payments contradict each other."""
    o = distinct_orders(src).select(
        "odr_order_id", "sit_site_id", "odr_status_id",
        F.exists("payments", lambda p: p["pay_status_id"] == "approved").alias("_approved"))
    canc = src.order_cases.filter(F.col("case_type") == "cancellation").select(
        F.col("ord_order_id").alias("_c_order"), F.col("sit_site_id").alias("_c_site")).distinct()
    j = o.join(canc, (o["odr_order_id"] == canc["_c_order"]) & (o["sit_site_id"] == canc["_c_site"]), "left")
    has_case = F.col("_c_order").isNotNull()
    cancelled = F.col("odr_status_id") == "cancelled"
    issues = F.array(
        F.when(cancelled & ~has_case, F.lit("cancelled_without_case")),
        F.when(has_case & ~F.coalesce(cancelled, F.lit(False)), F.lit("case_without_cancel")),
        F.when((F.col("odr_status_id") == "paid") & ~F.coalesce(F.col("_approved"), F.lit(False)),
               F.lit("paid_without_payment")),
    )
    return j.select("odr_order_id", "sit_site_id", "odr_status_id", F.explode(issues).alias("issue")).filter(
        F.col("issue").isNotNull())


def payment_outcomes(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per order: payment attempts by outcome, first approval date and days to approval."""
    o = distinct_orders(src)

    def n(status):
        return F.size(F.filter("payments", lambda p: p["pay_status_id"] == status))

    first = F.array_min(F.transform(F.filter("payments", lambda p: p["pay_status_id"] == "approved"),
                                    lambda p: p["pay_move_date"]))
    return o.select(
        "odr_order_id", "sit_site_id", "odr_created_dt", "odr_status_id",
        F.coalesce(F.size("payments"), F.lit(0)).cast("int").alias("payments"),
        n("approved").cast("int").alias("approved"), n("rejected").cast("int").alias("rejected"),
        n("refunded").cast("int").alias("refunded"), first.alias("first_approved"),
    ).withColumn("days_to_approval", F.datediff("first_approved", "odr_created_dt"))
