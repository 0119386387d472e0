"""Models for account planning, trained and scored with Spark ML on the sources:

* cancellation_risk  — probability that a recent order gets cancelled, learned from
  older orders (regularised logistic regression on order, channel and seller features);
* optin_propensity   — probability that an eligible, ready listing variation starts
  competing in the buy box within a week (logistic regression);
* seller_clusters    — behaviour groups of sellers (k-means on standardised volume,
  buy-box share, cancellation rate and supply);
* demand_forecast    — next week's daily units per reported site and domain: the
  domain's four-week daily level times the site's weekday profile.

Feature tables are built with DataFrame aggregations; only the fitted model's
coefficients or trees live on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.config import RunConfig
from shelfmart.functions import current_photo, in_sites, sale_value
from shelfmart.session import scratch_path
from shelfmart.sources import Sources
from shelfmart.sources.flatten import distinct_orders

REPUTATIONS = "bid_sell_rep_level"
ORDER_NUMERIC = ["lines", "units", "log_gmv", "log_max_price", "bb_share", "store_share", "tm_share", "elegible_share",
                 "opted_share", "app_missing", "seller_age_days", "managed_share", "stints", "dow"]
ORDER_CATEGORIES = ["rep", "segment", "sit_site_id"]


def fitted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The fitted model, stored and loaded again.

    A freshly fitted classifier keeps its training summary and with it the session, which can't
    be sent to the executors once the session has observed a write. A loaded one has neither.
    """
    path = scratch_path(train.sparkSession, "model")
    pipeline.fit(train).write().save(path)
    return PipelineModel.load(path)


def order_features(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per order: line, price and channel features of its current sale lines, its day and
    site, and features of its sellers' accounts. Statuses, cases and payments are not used."""
    orders = distinct_orders(src).select("odr_order_id", "sit_site_id", "odr_created_dt", "odr_status_id").dropDuplicates(
        ["odr_order_id"])
    sellers = src.sellers.select(
        F.col("cus_cust_id").alias("_s_id"), "seller_segmento", "cus_created_dt",
        F.coalesce(F.size("portfolio"), F.lit(0)).alias("_stints"))
    lines = src.bids.filter(current_photo(cfg)).join(sellers, F.col("cus_cust_id_sel") == F.col("_s_id"), "left")
    v = sale_value()
    per_order = lines.groupBy("ord_order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("bid_quantity_ok", F.lit(0))).alias("units"),
        F.log1p(F.coalesce(F.sum(v).cast("double"), F.lit(0.0))).alias("log_gmv"),
        F.log1p(F.coalesce(F.max("bid_base_current_price").cast("double"), F.lit(0.0))).alias("log_max_price"),
        F.avg((F.col("ite_catalog_listing") == 1).cast("double")).alias("bb_share"),
        F.avg((F.coalesce("ite_official_store_id", F.lit(0)) > 0).cast("double")).alias("store_share"),
        F.avg((F.col("mkt_marketplace_id") == cfg.marketplace).cast("double")).alias("tm_share"),
        F.avg(F.coalesce(F.col("ite_var_opt_elegible"), F.lit(0)).cast("double")).alias("elegible_share"),
        F.avg(F.coalesce(F.col("ite_var_opt_already_opted_in"), F.lit(0)).cast("double")).alias("opted_share"),
        F.avg(F.col("mapp_app_id").isNull().cast("double")).alias("app_missing"),
        F.min(F.coalesce(F.col(REPUTATIONS), F.lit("none"))).alias("rep"),
        F.min(F.coalesce(F.col("seller_segmento"), F.lit("none"))).alias("segment"),
        F.min("cus_created_dt").alias("_seller_since"),
        F.avg((F.col("_stints") > 0).cast("double")).alias("managed_share"),
        F.max(F.coalesce(F.col("_stints"), F.lit(0))).alias("stints"))
    j = orders.join(per_order, orders["odr_order_id"] == per_order["ord_order_id"], "left").drop("ord_order_id")
    j = j.withColumn("seller_age_days", F.datediff("odr_created_dt", "_seller_since")).withColumn(
        "dow", F.dayofweek("odr_created_dt")).withColumn("has_lines", F.col("lines").isNotNull())
    fill = {c: 0 for c in ORDER_NUMERIC}
    return j.fillna(fill).fillna({"rep": "none", "segment": "none"}).withColumn(
        "label", (F.col("odr_status_id") == "cancelled").cast("double"))


def _order_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ORDER_CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in ORDER_CATEGORIES],
                        outputCols=[f"{c}_vec" for c in ORDER_CATEGORIES], handleInvalid="keep")
    asm = VectorAssembler(inputCols=ORDER_NUMERIC + [f"{c}_vec" for c in ORDER_CATEGORIES], outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01)
    return Pipeline(stages=[*idx, enc, asm, lr])


def cancellation_risk(src: Sources, cfg: RunConfig) -> DataFrame:
    """Score orders created in [D-30, D-1] (with a current sale line) by cancellation risk.

    The model is fitted on orders created from the history start to D-31, whose
    outcome is known by the run date.
    """
    feats = order_features(src, cfg)
    train = feats.filter(F.col("odr_created_dt").between(F.lit(cfg.history_start), F.lit(cfg.days_back(31))))
    score = feats.filter(F.col("odr_created_dt").between(F.lit(cfg.days_back(30)), F.lit(cfg.yesterday))
                         & F.col("has_lines"))
    model = fitted(_order_pipeline(), train)
    scored = model.transform(score)
    return scored.select("odr_order_id", vector_to_array("probability")[1].alias("score"))


def seller_history(src: Sources, cfg: RunConfig, wanted: DataFrame) -> DataFrame:
    """Sales and supply of each wanted (seller, day) over all earlier days, that day excluded.

    The window runs over one seller's daily totals, at most one row per day.
    """
    seller, zero = "cus_cust_id_sel", F.lit(0).cast("bigint")
    names = ["lines", "flagged", "bb", "supply", "supply_rows"]
    sales = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1)).groupBy(
        seller, F.col("tim_day_winning_date").alias("tim_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("ite_catalog_listing").alias("flagged"),
        F.sum("ite_catalog_listing").alias("bb"), zero.alias("supply"), zero.alias("supply_rows"))
    supply = src.live_listings.groupBy(seller, "tim_day").agg(
        zero.alias("lines"), zero.alias("flagged"), zero.alias("bb"), F.sum("livelistings").alias("supply"),
        F.count("livelistings").alias("supply_rows"))
    asked = wanted.distinct().select(seller, "tim_day", *[zero.alias(n) for n in names])
    days = sales.unionByName(supply).unionByName(asked).groupBy(seller, "tim_day").agg(*[F.sum(n).alias(n) for n in names])
    before = Window.partitionBy(seller).orderBy(F.unix_date("tim_day")).rangeBetween(Window.unboundedPreceding, -1)
    past = days.select(seller, "tim_day", *[F.sum(n).over(before).alias(n) for n in names])
    return past.select(seller, "tim_day", F.log1p("lines").alias("seller_log_lines"),
                       F.try_divide("bb", "flagged").alias("seller_bb_share"),
                       F.log1p(F.try_divide("supply", "supply_rows")).alias("seller_log_supply"))


def optin_features(src: Sources, cfg: RunConfig, first: dt.date, last: dt.date) -> DataFrame:
    """Per eligible, ready, not yet competing variation and day: history and seller features,
    and whether it competes on any of the next seven days."""
    h = src.optin_history.select("tim_day", "sit_site_id", "ite_item_id", "ite_var_id", "cus_cust_id_sel",
                                 "ctlg_prod_id", "ite_opt_elegible", "ite_var_opt_competing",
                                 "ite_var_opt_ready_for_optin")
    per_day = h.groupBy("tim_day", "sit_site_id", "ite_item_id", "ite_var_id").agg(
        F.max("cus_cust_id_sel").alias("cus_cust_id_sel"), F.max("ite_opt_elegible").alias("elig"),
        F.max("ite_var_opt_competing").alias("comp"), F.max(F.coalesce("ite_var_opt_ready_for_optin", F.lit(0))).alias(
            "ready"))
    # One variation has at most one row per day, so its days before and after are found in a window of few rows.
    days = Window.partitionBy("sit_site_id", "ite_item_id", "ite_var_id").orderBy(F.unix_date("tim_day"))
    past, week = days.rangeBetween(-14, -1), days.rangeBetween(1, 7)
    seen = per_day.select(
        "*", F.coalesce(F.max((F.col("comp") == 1).cast("double")).over(week), F.lit(0.0)).alias("label"),
        F.count("tim_day").over(past).alias("days_seen_14"), F.sum("ready").over(past).alias("ready_days_14"),
        F.sum("comp").over(past).alias("competing_days_14"))
    cand = seen.filter((F.col("elig") == 1) & (F.col("ready") == 1) & (F.col("comp") == 0)
                       & F.col("tim_day").between(F.lit(first), F.lit(last)))
    sellers = seller_history(src, cfg, cand.select("cus_cust_id_sel", "tim_day"))
    out = cand.join(sellers, ["cus_cust_id_sel", "tim_day"], "left")
    return out.fillna(0, subset=["days_seen_14", "ready_days_14", "competing_days_14", "seller_log_lines",
                                 "seller_bb_share", "seller_log_supply"]).withColumn("var_is_base",
                                                                                     (F.col("ite_var_id") == 0).cast("int"))


OPTIN_NUMERIC = ["days_seen_14", "ready_days_14", "competing_days_14", "seller_log_lines", "seller_bb_share",
                 "seller_log_supply", "var_is_base"]


def optin_propensity(src: Sources, cfg: RunConfig) -> DataFrame:
    """Score yesterday's eligible, ready, not yet competing variations by their chance of
    competing within a week; fitted on candidates whose following week is known."""
    train = optin_features(src, cfg, cfg.history_start, cfg.days_back(9))
    score = optin_features(src, cfg, cfg.yesterday, cfg.yesterday)
    asm = VectorAssembler(inputCols=OPTIN_NUMERIC, outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01)
    model = fitted(Pipeline(stages=[asm, lr]), train)
    return model.transform(score).select("tim_day", "sit_site_id", "ite_item_id", "ite_var_id", "cus_cust_id_sel",
                                         vector_to_array("probability")[1].alias("score"))


SELLER_FEATURES = ["log_gmv", "bb_share", "cancel_rate", "log_supply"]


def seller_clusters(src: Sources, cfg: RunConfig, k: int = 4) -> DataFrame:
    """Sellers grouped by volume, buy-box share, cancellation rate and supply (k-means, k groups)."""
    first, last = F.lit(cfg.days_back(90)), F.lit(cfg.yesterday)
    s = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1)
                        & F.col("tim_day_winning_date").between(first, last))
    canc = src.order_cases.filter(F.col("case_type") == "cancellation").select(
        F.col("ord_order_id").alias("_c_order"), F.col("sit_site_id").alias("_c_site")).distinct()
    orders = s.select("cus_cust_id_sel", "sit_site_id", "ord_order_id").distinct()
    orders = orders.join(canc, (orders["ord_order_id"] == canc["_c_order"]) & (orders["sit_site_id"] == canc["_c_site"]),
                         "left")
    rate = orders.groupBy("cus_cust_id_sel").agg(
        (F.count("_c_order") / F.count(F.lit(1))).alias("cancel_rate"))
    vol = s.groupBy("cus_cust_id_sel").agg(
        F.log1p(F.coalesce(F.sum(sale_value()).cast("double"), F.lit(0.0))).alias("log_gmv"),
        F.avg((F.col("ite_catalog_listing") == 1).cast("double")).alias("bb_share"))
    sup = src.live_listings.filter(F.col("tim_day").between(first, last)).groupBy("cus_cust_id_sel").agg(
        F.log1p(F.avg("livelistings")).alias("log_supply"))
    feats = vol.join(rate, "cus_cust_id_sel", "left").join(sup, "cus_cust_id_sel", "left").fillna(0.0)
    asm = VectorAssembler(inputCols=SELLER_FEATURES, outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=11, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[asm, scaler, km]).fit(feats)
    return model.transform(feats).select("cus_cust_id_sel", "cluster", *SELLER_FEATURES)


def demand_forecast(src: Sources, cfg: RunConfig, weeks: int = 4, horizon: int = 7) -> DataFrame:
    """Daily units for [D, D+horizon-1] per reported site and domain.

    Level: the domain's mean daily units over the last ``weeks`` weeks (days without
    sales count as 0). Weekday profile: pooled over all domains of the site, the
    mean units of each weekday over twice that span divided by the site's daily
    mean, so sparse domains borrow the site's weekly pattern.
    """
    span = 7 * weeks
    first = cfg.days_back(2 * span)
    s = src.bids.filter(current_photo(cfg) & (F.col("ite_gmv_flag") == 1) & in_sites(cfg)
                        & F.col("tim_day_winning_date").between(F.lit(first), F.lit(cfg.yesterday)))
    recent = F.col("tim_day_winning_date") >= F.lit(cfg.days_back(span))
    level = s.groupBy("sit_site_id", "dom_domain_id").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("bid_quantity_ok"))), F.lit(0)) / F.lit(float(span))).alias("_level"))
    site_dow = s.groupBy("sit_site_id", F.dayofweek("tim_day_winning_date").alias("dow")).agg(
        (F.sum("bid_quantity_ok") / F.lit(2.0 * weeks)).alias("_dow_units"))
    site_day = s.groupBy("sit_site_id").agg((F.sum("bid_quantity_ok") / F.lit(2.0 * span)).alias("_day_units"))
    profile = site_dow.join(site_day, "sit_site_id").select(
        "sit_site_id", "dow", F.when(F.col("_day_units") > 0, F.col("_dow_units") / F.col("_day_units")).alias("_factor"))
    days = F.explode(F.sequence(F.lit(cfg.run_date), F.lit(cfg.run_date + dt.timedelta(days=horizon - 1))))
    keys = level.select("sit_site_id", "dom_domain_id", "_level", days.alias("forecast_day")).withColumn(
        "dow", F.dayofweek("forecast_day"))
    out = keys.join(profile, ["sit_site_id", "dow"], "left")
    return out.select("forecast_day", "sit_site_id", "dom_domain_id",
                      (F.col("_level") * F.coalesce(F.col("_factor"), F.lit(1.0))).alias("units_forecast"))
