"""Entry points: every query as a function of (spark, root), root being the folder
holding the source tables as ``<name>.parquet``. Each builds the sources and the
run configuration (defaults unless ``run_date`` is given) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.config import RunConfig, as_date
from shelfmart.plans import  cohort, listings, quality, reports, scope
from shelfmart.jobs import exports, incremental, publication
from shelfmart.plans import approx, effects, fanout, models, scorecard, targets
from shelfmart.session import scratch_path
from shelfmart.sinks import read_table, write_clustered
from shelfmart.sources import Sources, flatten
from shelfmart.sources.schemas import BIDS
from shelfmart.sources.tables import table_path


def _cfg(run_date=None) -> RunConfig:
    return RunConfig() if run_date is None else RunConfig(run_date=as_date(run_date))


def active_domains(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Domains holding at least one product in active buy-box status."""
    return scope.active_domains(Sources(spark, root))


def product_hierarchy(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Catalog products of active domains with one parent level, branch and buy-box labels."""
    return scope.product_hierarchy(Sources(spark, root))


def product_supply(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Active buy-box products with winner, parent id and yesterday's live supply."""
    return scorecard.product_supply(Sources(spark, root), _cfg(run_date))


def trailing_product_sales(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Thirty-one days of GMV and units per active buy-box product."""
    return scorecard.trailing_product_sales(Sources(spark, root), _cfg(run_date))


def price_benchmarks(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Lowest qualifying listing price and lowest competitor price per active product."""
    return scorecard.price_benchmarks(Sources(spark, root), _cfg(run_date))


def product_scorecard(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Scorecard per active buy-box product: winner, supply, sales and price benchmarks."""
    return scorecard.product_scorecard(Sources(spark, root), _cfg(run_date))


def product_readiness_history(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Readiness funnel per site and domain: products, with an offer, with a winner."""
    return scorecard.product_readiness_history(Sources(spark, root), _cfg(run_date))


def winner_price_gap(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Gap between each winner's price and the lowest listing and competitor prices."""
    return scorecard.winner_price_gap(Sources(spark, root), _cfg(run_date))


def supply_gap_products(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Products that sold last month but had no catalog supply yesterday."""
    return scorecard.supply_gap_products(Sources(spark, root), _cfg(run_date))


def commercial_targets(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Yesterday's opt-in candidate listings of managed sellers with their account manager."""
    return targets.commercial_targets(Sources(spark, root), _cfg(run_date))


def advisor_target_summary(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per account manager: candidate listings, managed sellers and share competing."""
    return targets.advisor_target_summary(Sources(spark, root), _cfg(run_date))


def advisor_performance(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Thirty-one days of GMV, units and sellers credited to each account manager."""
    return targets.advisor_performance(Sources(spark, root), _cfg(run_date))


def cohort_claims(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Claims by reason on the referral cohort's own and original-listing sales."""
    return cohort.cohort_claims(Sources(spark, root), _cfg(run_date))


def cohort_sales(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Units and GMV per day for the referral cohort, on the listing and on its originals."""
    return cohort.cohort_sales(Sources(spark, root), _cfg(run_date))


def cohort_status_history(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily count of the cohort's current listings per site, domain and status."""
    return cohort.cohort_status_history(Sources(spark, root), _cfg(run_date))


def cohort_cumulative_gmv(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily and running GMV since cohort start per site and arm."""
    return cohort.cohort_cumulative_gmv(Sources(spark, root), _cfg(run_date))


def cohort_lift(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per cohort listing: catalog-listing GMV against original-listing GMV and the share."""
    return cohort.cohort_lift(Sources(spark, root), _cfg(run_date))


def domain_sales_history(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily history of counted sales per site and domain."""
    return reports.domain_sales_history(Sources(spark, root), _cfg(run_date))


def weekly_sales_rollup(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Weekly units and GMV at week, week-site and week-site-domain levels."""
    return reports.weekly_sales_rollup(Sources(spark, root), _cfg(run_date))


def month_to_date_gmv(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily GMV per site with its month-to-date running total."""
    return reports.month_to_date_gmv(Sources(spark, root), _cfg(run_date))


def top_products_by_gmv(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The twenty products with the most 31-day GMV per site, ties kept."""
    return reports.top_products_by_gmv(Sources(spark, root), _cfg(run_date))


def seller_concentration_top10(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Share of a month's GMV held by the ten largest sellers per site and domain."""
    return reports.seller_concentration_top10(Sources(spark, root), _cfg(run_date))


def top_seller_daily_share(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily share of units taken by each site's largest seller."""
    return reports.top_seller_daily_share(Sources(spark, root), _cfg(run_date))


def seller_first_catalog_sale(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """First counted sale, first buy-box sale and days between per seller."""
    return reports.seller_first_catalog_sale(Sources(spark, root), _cfg(run_date))


def catalog_coverage(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Share of a month's GMV resolving to an existing catalog product."""
    return reports.catalog_coverage(Sources(spark, root), _cfg(run_date))


def seller_daily_scorecard(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per seller and day: lines, orders, units, GMV and orders with cases."""
    return reports.seller_daily_scorecard(Sources(spark, root), _cfg(run_date))


def claim_reason_mix(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Ninety-day mix of claim reasons per site."""
    return reports.claim_reason_mix(Sources(spark, root), _cfg(run_date))


def item_price_history(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Listing price across snapshots with the previous price and relative change."""
    return listings.item_price_history(Sources(spark, root), _cfg(run_date))


def listing_snapshot_diff(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """What changed on each listing between the last monthly and the current snapshot."""
    return listings.listing_snapshot_diff(Sources(spark, root), _cfg(run_date))


def catalog_adoption_snapshot(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Current share of active listings that are catalog listings or tied to a product."""
    return listings.catalog_adoption_snapshot(Sources(spark, root), _cfg(run_date))


def price_dispersion(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Count, minimum, median and maximum current price of each product's active listings."""
    return listings.price_dispersion(Sources(spark, root), _cfg(run_date))


def new_listings_trend(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily new listings per reported site with a trailing seven-day average."""
    return listings.new_listings_trend(Sources(spark, root), _cfg(run_date))


def listing_sell_through(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Share of new listings per site and week that sold within seven days."""
    return listings.listing_sell_through(Sources(spark, root), _cfg(run_date))


def domain_mismatch_report(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Products whose status row names another domain than the catalog."""
    return listings.domain_mismatch_report(Sources(spark, root), _cfg(run_date))


def price_anomaly_flags(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Sale lines priced far from their product's median price that month."""
    return listings.price_anomaly_flags(Sources(spark, root), _cfg(run_date))


def source_quality_report(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Rows breaking each fixed data-quality rule of the sources."""
    return quality.source_quality_report(Sources(spark, root), _cfg(run_date))


def key_profile(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Rows, NULLs, distinct values and largest fan-out of the marts' join keys."""
    return quality.key_profile(Sources(spark, root), _cfg(run_date))


def duplicate_line_report(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Exact repeats and multi-snapshot sale lines per day and snapshot."""
    return quality.duplicate_line_report(Sources(spark, root), _cfg(run_date))


def late_arrival_report(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Late-loaded sale lines and the largest loading lag per sale day."""
    return quality.late_arrival_report(Sources(spark, root), _cfg(run_date))


def order_status_consistency(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Orders whose status, cancellation cases and payments contradict each other."""
    return quality.order_status_consistency(Sources(spark, root), _cfg(run_date))


def payment_outcomes(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Per order: payment attempts by outcome and days to first approval."""
    return quality.payment_outcomes(Sources(spark, root), _cfg(run_date))


def orders_payments_flatten(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One row per order and payment element (an order without payments keeps one row).

    The stored form is written by :func:`shelfmart.jobs.exports.write_orders_and_payments`.
    """
    return flatten.orders_payments_flatten(Sources(spark, root))


def portfolio_stints(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Sellers' managed-portfolio stints as validity intervals, flagging open and overlapping ones."""
    return flatten.portfolio_stints(Sources(spark, root))


def approx_distinct_sellers(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Estimated distinct selling sellers per day, site and domain over a month."""
    return approx.approx_distinct_sellers(Sources(spark, root), _cfg(run_date))


def approx_price_quantiles(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Approximate median and 90th percentile of active listing prices per site and domain."""
    return approx.approx_price_quantiles(Sources(spark, root), _cfg(run_date))


def approx_heavy_sellers(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Sellers holding at least one percent of a site's monthly units, with bounded error."""
    return approx.approx_heavy_sellers(Sources(spark, root), _cfg(run_date))


def daily_site_sales_restatement(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Daily site sales of only the sale days touched by the last week's loads, replaced in their stored table."""
    table = scratch_path(spark, "daily-site-sales")
    if not incremental.run_daily_site_sales_restatement(spark, root, table, _cfg(run_date)):
        return spark.createDataFrame([], "tim_day_winning_date date, sit_site_id string, lines bigint, si bigint, gmv decimal(38,2)")
    return read_table(spark, table, incremental.SITE_SALES)


def current_bids_upsert(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Latest delivered version of every sale line, merged batch by batch (monthly load batches)."""
    src = Sources(spark, root)
    table = scratch_path(spark, "current-bids")
    incremental.run_current_bids_upsert(spark, src.bids, table, scratch_path(spark, "current-bids-state"))
    return read_table(spark, table, incremental.LATEST_COLUMNS)


def cancellation_risk(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Cancellation risk of every order created in the last thirty days, learned from older orders."""
    return models.cancellation_risk(Sources(spark, root), _cfg(run_date))


def optin_propensity(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Chance that each eligible, ready variation starts competing in the buy box within a week."""
    return models.optin_propensity(Sources(spark, root), _cfg(run_date))


def seller_clusters(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Behaviour groups of sellers by volume, buy-box share, cancellation rate and supply."""
    return models.seller_clusters(Sources(spark, root), _cfg(run_date))


def demand_forecast(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Next week's daily units per reported site and domain (four-week level times weekday profile)."""
    return models.demand_forecast(Sources(spark, root), _cfg(run_date))


def optin_sales_effect(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Sales in the two weeks before and after listings start competing in the buy box."""
    return effects.optin_sales_effect(Sources(spark, root), _cfg(run_date))


def case_development(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Post-sale cases of each week's orders by the age of the orders."""
    return effects.case_development(Sources(spark, root), _cfg(run_date))


def mart_fanout_audit(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """How much repeated keys inflate the GMV of the marts."""
    return fanout.mart_fanout_audit(Sources(spark, root), _cfg(run_date))


def order_payment_store(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Store the order and payment tables, and report per day and site what they hold."""
    orders, payments = scratch_path(spark, "orders"), scratch_path(spark, "payments")
    exports.write_orders_and_payments(spark, root, orders, payments)
    return exports.stored_orders_and_payments(spark, orders, payments)


def gmv_change_drivers(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Weekly GMV change per domain, split into units, prices and products that started or stopped selling."""
    return reports.gmv_change_drivers(Sources(spark, root), _cfg(run_date))


def checked_mart_publication(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Publish yesterday's marts into a new folder if their figures look complete; the figures and what was published."""
    return publication.publish_checked_marts(spark, root, scratch_path(spark, "published"), _cfg(run_date))


def cohort_control_effect(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """GMV gained by listings that got a catalog copy, against similar listings left alone."""
    return effects.cohort_control_effect(Sources(spark, root), _cfg(run_date))
