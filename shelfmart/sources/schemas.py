"""Declared schemas of the raw sources. Every column is nullable; money is decimal(18,2)."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
L, I, S, D, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BIDS = _struct(
    ("bid_id", L), ("tim_day_winning_date", D), ("sit_site_id", S), ("ite_item_id", L),
    ("ite_variation_id", L), ("ctlg_prod_id", L), ("ite_catalog_product_id_str", S),
    ("ite_catalog_listing", I), ("dom_domain_id", S), ("ord_order_id", L), ("cus_cust_id_sel", L),
    ("ite_official_store_id", L), ("photo_id", S), ("ite_gmv_flag", I), ("mkt_marketplace_id", S),
    ("bid_quantity_ok", I), ("bid_current_price", MONEY), ("bid_site_current_price", MONEY),
    ("bid_base_current_price", MONEY), ("ite_var_opt_elegible", I), ("ite_var_opt_already_opted_in", I),
    ("bid_sell_rep_level", S), ("mapp_app_id", S), ("aud_ins_dttm", TS),
)

ITEM_PHOTOS = _struct(
    ("ite_item_id", L), ("sit_site_id", S), ("photo_id", S), ("cus_cust_id_sel", L), ("ctlg_prod_id", L),
    ("ite_dom_domain_id", S), ("ite_item_title", S), ("ite_catalog_listing", I), ("ite_auction_start", D),
    ("ite_status", S), ("ite_item_status", S), ("ite_ll_flag", I), ("ite_condition", S),
    ("ite_current_price", MONEY), ("ite_referrer_id", L), ("ite_official_store_id", L),
)

CATALOG_PRODUCTS = _struct(
    ("prd_product_id", L), ("sit_site_id", S), ("prd_name", S), ("dom_domain_id", S),
    ("prd_parent_id", S), ("prd_created_dt", D),
)

PRODUCT_STATUS = _struct(
    ("prd_product_id", L), ("sit_site_id", S), ("dom_domain_id", S), ("status", S), ("aud_ins_dt", TS),
    ("ite_item_id_winner", L), ("ite_price_winner", MONEY),
)

LIVE_LISTINGS = _struct(
    ("tim_day", D), ("sit_site_id", S), ("cus_cust_id_sel", L), ("dom_domain_id", S), ("ctlg_prod_id", L),
    ("livelistings", L), ("livelistings_catalog", L),
)

OPTIN_HISTORY = _struct(
    ("tim_day", D), ("sit_site_id", S), ("ite_item_id", L), ("ite_var_id", L), ("cus_cust_id_sel", L),
    ("ctlg_prod_id", L), ("ite_opt_elegible", I), ("ite_var_opt_competing", I),
    ("ite_var_opt_ready_for_optin", I),
)

# The first column's name varies with the delivery, so this table is read by place.
ITEM_LINKS = _struct(
    ("catalog_item_id", L), ("sit_site_id", S), ("ite_item_id", L), ("ite_var_id", L), ("aud_ins_dt", D),
)

COMPETITOR_PRICES = _struct(
    ("sit_site_id", S), ("prd_product_id", L), ("photo_id", S), ("comp_offer_id", S), ("comp_source", S),
    ("comp_item_price", MONEY), ("comp_seen_dttm", TS),
)

LISTING_CHANGES = _struct(
    ("ite_item_id", L), ("sit_site_id", S), ("chg_dttm", TS), ("ctlg_prod_id", L), ("ite_catalog_listing", I),
    ("ite_auction_start", D), ("ite_status", S), ("ite_ll_flag", I), ("ite_condition", S), ("ite_current_price", MONEY),
)

COMPETITOR_CHANGES = _struct(
    ("prd_product_id", L), ("sit_site_id", S), ("comp_offer_id", S), ("comp_source", S), ("chg_dttm", TS),
    ("comp_item_price", MONEY),
)

PRODUCT_CHANGES = _struct(
    ("prd_product_id", L), ("sit_site_id", S), ("chg_dttm", TS), ("dom_domain_id", S), ("status", S),
    ("ite_item_id_winner", L), ("ite_price_winner", MONEY),
)

MATCH_REQUESTS = _struct(
    ("ite_item_id", L), ("sit_site_id", S), ("req_dttm", TS), ("dom_domain_id", S), ("req_title", S),
)

PAYMENT = _struct(("pay_payment_id", L), ("pay_move_date", D), ("pay_status_id", S))

PURCHASE_ORDERS = _struct(
    ("odr_order_id", L), ("sit_site_id", S), ("odr_created_dt", D), ("odr_status_id", S),
    ("odr_cancel_cause_id", S), ("odr_last_updated", TS), ("payments", T.ArrayType(PAYMENT, True)),
)

ORDER_CASES = _struct(
    ("case_id", L), ("case_type", S), ("ord_order_id", L), ("sit_site_id", S), ("case_created_dttm", TS),
    ("cla_reason_detail", S),
)

STINT = _struct(
    ("ite_official_store_id", L), ("fecha_desde", D), ("fecha_hasta", D), ("asesor", S), ("asesor_id", L),
    ("tipofoco", S),
)

SELLERS = _struct(
    ("cus_cust_id", L), ("sit_site_id", S), ("cus_nickname", S), ("seller_segmento", S), ("cus_created_dt", D),
    ("portfolio", T.ArrayType(STINT, True)),
)

APP_CODES = _struct(("code_kind", S), ("code", S), ("code_value", S))

SCHEMAS: dict[str, T.StructType] = {
    "bids": BIDS,
    "item_photos": ITEM_PHOTOS,
    "catalog_products": CATALOG_PRODUCTS,
    "product_status": PRODUCT_STATUS,
    "live_listings": LIVE_LISTINGS,
    "optin_history": OPTIN_HISTORY,
    "item_links": ITEM_LINKS,
    "competitor_prices": COMPETITOR_PRICES,
    "listing_changes": LISTING_CHANGES,
    "competitor_changes": COMPETITOR_CHANGES,
    "product_changes": PRODUCT_CHANGES,
    "match_requests": MATCH_REQUESTS,
    "purchase_orders": PURCHASE_ORDERS,
    "order_cases": ORDER_CASES,
    "sellers": SELLERS,
    "app_codes": APP_CODES,
}
