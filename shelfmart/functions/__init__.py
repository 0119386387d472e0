"""Reusable column expressions: sale-line filters, keys and labels."""

from shelfmart.functions.columns import (
    TOTAL_MONEY,
    day_between,
    counted_sale,
    current_photo,
    days_between,
    in_sites,
    money_total,
    parent_product_id,
    product_key,
    sale_value,
    tm_sale,
    week_start,
)

__all__ = [
    "TOTAL_MONEY", "day_between",
    "counted_sale", "current_photo", "days_between", "in_sites", "money_total", "parent_product_id",
    "product_key", "sale_value", "tm_sale", "week_start",
]
