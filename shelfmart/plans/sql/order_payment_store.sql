WITH orders AS (SELECT DISTINCT * FROM purchase_orders),
pays AS (SELECT odr_order_id, sit_site_id, unnest(payments) AS p FROM orders),
days AS (
  SELECT odr_created_dt AS tim_day, sit_site_id, odr_order_id AS created, NULL AS paid, NULL AS status FROM orders
  UNION ALL
  SELECT p.pay_move_date, sit_site_id, NULL, odr_order_id, coalesce(p.pay_status_id, '') FROM pays
)
SELECT tim_day, sit_site_id, count(created) AS orders_created, count(paid) AS payments,
  count(DISTINCT paid) AS orders_with_payment, count(*) FILTER (status = 'approved') AS approved,
  count(*) FILTER (status = 'refunded') AS refunded
FROM days GROUP BY ALL
