"""Model quality on held-out orders, and the physical plans of the stored marts."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shelfmart import queries
from shelfmart.config import RunConfig
from shelfmart.plans import  models
from shelfmart.sources import Sources


def test_cancellation_risk_ranks_held_out_orders(spark, sf001):
    src, cfg = Sources(spark, sf001), RunConfig()
    scored = models.cancellation_risk(src, cfg)
    labels = src.purchase_orders.select(
        "odr_order_id", (F.col("odr_status_id") == "cancelled").cast("double").alias("label")).distinct()
    joined = scored.join(labels, "odr_order_id")
    assert scored.count() == scored.select("odr_order_id").distinct().count()
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.68


def test_models_score_after_an_observed_write(spark, sf0001, scratch):
    """Stored marts count their rows with an observation; models must still score in that session."""
    written = Observation()
    spark.range(3).observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(os.path.join(scratch, "observed"))
    assert written.get == {"rows": 3}
    for model in (models.optin_propensity, models.cancellation_risk):
        scores = [r["score"] for r in model(Sources(spark, sf0001), RunConfig()).collect()]
        assert scores and all(0 <= s <= 1 for s in scores)


def broadcast_keys(df) -> list[str]:
    """The lines of the planned joins that broadcast a side."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "BroadcastHashJoin" in line]


def test_optin_history_is_not_broadcast(spark, sf0001):
    """The history packs into small files, so joining it with itself broadcast all of it."""
    cfg = RunConfig()
    features = models.optin_features(Sources(spark, sf0001), cfg, cfg.history_start, cfg.days_back(9))
    assert not [line for line in broadcast_keys(features) if "ite_var_id" in line]


def test_demand_forecast_backtest(spark, sf001):
    """Forecast the last week from the four weeks before it; the mean forecast must have a lower
    squared error than both a zero forecast and last week's same-day units."""
    import datetime as dt

    cfg = RunConfig(run_date=dt.date(2020, 1, 25))
    src = Sources(spark, sf001)
    fc = models.demand_forecast(src, cfg)
    counted = src.bids.filter((F.col("photo_id") == "TODATE") & (F.col("ite_gmv_flag") == 1)
                              & F.col("sit_site_id").isin("MLA", "MLB", "MLM"))

    def week_units(start, name):
        return counted.filter(F.col("tim_day_winning_date").between(F.lit(start), F.lit(start + dt.timedelta(days=6)))
                              ).groupBy(F.date_add("tim_day_winning_date", (cfg.run_date - start).days).alias("forecast_day"),
                                        "sit_site_id", "dom_domain_id").agg(F.sum("bid_quantity_ok").alias(name))

    actual = week_units(cfg.run_date, "units")
    last_week = week_units(cfg.run_date - dt.timedelta(days=7), "naive")
    keys = ["forecast_day", "sit_site_id", "dom_domain_id"]
    j = fc.join(actual, keys, "left").join(last_week, keys, "left").fillna(0, ["units", "naive"])
    err = j.agg(F.avg((F.col("units_forecast") - F.col("units")) ** 2).alias("model"),
                F.avg(F.col("units") ** 2).alias("zero"),
                F.avg((F.col("naive") - F.col("units")) ** 2).alias("naive")).collect()[0]
    assert err.model < err.zero and err.model < err.naive


def test_seller_history_ignores_the_day_itself_and_later_days(spark, sf0001):
    cfg, whole, cut = RunConfig(), Sources(spark, sf0001), Sources(spark, sf0001)
    day = cfg.days_back(10)
    cut.bids = cut.bids.filter(F.col("tim_day_winning_date") < F.lit(day))
    cut.live_listings = cut.live_listings.filter(F.col("tim_day") < F.lit(day))
    wanted = whole.bids.select("cus_cust_id_sel", F.lit(day).alias("tim_day")).distinct()
    rows = [sorted(models.seller_history(src, cfg, wanted).filter(F.col("tim_day") == F.lit(day)).dropna().collect())
            for src in (whole, cut)]
    assert rows[0] == rows[1] and rows[0]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
