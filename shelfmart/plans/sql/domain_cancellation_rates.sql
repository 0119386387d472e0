WITH s AS (
  SELECT DISTINCT sit_site_id, dom_domain_id, ord_order_id FROM bids
  WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM' AND sit_site_id IN ('MLA', 'MLB', 'MLM')
    AND tim_day_winning_date BETWEEN DATE '2019-11-03' AND DATE '2020-01-31'
), c AS (SELECT DISTINCT ord_order_id, sit_site_id FROM order_cases WHERE case_type = 'cancellation')
SELECT s.sit_site_id, s.dom_domain_id, count(s.ord_order_id) AS orders, count(c.ord_order_id) AS cancelled_orders,
       CASE WHEN count(s.ord_order_id) > 0 THEN count(c.ord_order_id) / count(s.ord_order_id) END AS cancel_rate
FROM s LEFT JOIN c ON c.ord_order_id = s.ord_order_id AND c.sit_site_id = s.sit_site_id
GROUP BY 1, 2
