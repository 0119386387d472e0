WITH s AS (
  SELECT * FROM bids
  WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM'
    AND tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
), t AS (
  SELECT DISTINCT ord_order_id, sit_site_id, case_type FROM order_cases
)
SELECT tim_day_winning_date, sit_site_id, cus_cust_id_sel, count(*) AS lines, count(DISTINCT ord_order_id) AS orders,
       sum(bid_quantity_ok) AS si, sum(bid_quantity_ok * bid_base_current_price) AS gmv,
       sum(CASE WHEN ite_catalog_listing = 1 THEN bid_quantity_ok * bid_base_current_price END) AS gmv_bb,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.ord_order_id = s.ord_order_id AND t.sit_site_id = s.sit_site_id
                                        AND t.case_type = 'cancellation') THEN ord_order_id END) AS cancelled_orders,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.ord_order_id = s.ord_order_id AND t.sit_site_id = s.sit_site_id
                                        AND t.case_type = 'support') THEN ord_order_id END) AS support_orders,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.ord_order_id = s.ord_order_id AND t.sit_site_id = s.sit_site_id
                                        AND t.case_type = 'claim') THEN ord_order_id END) AS claim_orders
FROM s GROUP BY 1, 2, 3
