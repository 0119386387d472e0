"""Column expressions shared by the marts. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.config import RunConfig

TOTAL_MONEY = T.DecimalType(38, 2)


def current_photo(cfg: RunConfig, col: str = "photo_id") -> Column:
    """Row belongs to the current snapshot."""
    return F.col(col) == F.lit(cfg.current_photo)


def counted_sale() -> Column:
    """Sale line counts towards GMV."""
    return F.col("ite_gmv_flag") == 1


def tm_sale(cfg: RunConfig) -> Column:
    """Sale line of the core marketplace."""
    return F.col("mkt_marketplace_id") == F.lit(cfg.marketplace)


def in_sites(cfg: RunConfig, col: str = "sit_site_id") -> Column:
    return F.col(col).isin(list(cfg.sites))


def day_between(col: str, start: dt.date, end: dt.date) -> Column:
    return F.col(col).between(F.lit(start), F.lit(end))


def sale_value(price: str = "bid_base_current_price", qty: str = "bid_quantity_ok") -> Column:
    """price × quantity, exact decimal."""
    return F.col(price) * F.col(qty)


def money_total(c: Column) -> Column:
    return c.cast(TOTAL_MONEY)


def product_key(site: str = "sit_site_id", product: str = "prd_product_id") -> Column:
    """Site code and product id as one string, as in 'MLB1000123'; NULL if either is."""
    return F.concat(F.trim(F.col(site)), F.col(product).cast("long").cast("string"))


def parent_product_id(parent_key: str = "prd_parent_id", own_id: str = "prd_product_id") -> Column:
    """Numeric id behind a parent key (drop the 3-letter site prefix); the own id without one."""
    return F.coalesce(F.substring(F.col(parent_key), 4, 1 << 30).cast("long"), F.col(own_id).cast("long"))


def week_start(col: str) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", F.col(col)).cast("date")


def days_between(end: Column, start: Column) -> Column:
    return F.datediff(end, start)
