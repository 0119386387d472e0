WITH o AS (
  SELECT DISTINCT odr_order_id, sit_site_id, odr_created_dt, CAST(date_trunc('week', odr_created_dt) AS DATE) AS week FROM purchase_orders
), c AS (
  SELECT o.sit_site_id, o.week, case_type, odr_order_id, CAST(case_created_dttm AS DATE) - odr_created_dt AS age
  FROM order_cases k JOIN o ON o.odr_order_id = k.ord_order_id AND o.sit_site_id = k.sit_site_id
), grid AS (
  SELECT sit_site_id, week, count(*) AS orders FROM o GROUP BY ALL
)
SELECT g.sit_site_id, g.week, t.case_type, a.age, g.orders, count(c.age) AS cases, count(DISTINCT c.odr_order_id) AS orders_hit,
       count(DISTINCT c.odr_order_id) / g.orders AS rate
FROM grid g CROSS JOIN (VALUES ('cancellation'), ('support'), ('claim')) t(case_type) CROSS JOIN range(0, 91) a(age)
LEFT JOIN c ON c.sit_site_id = g.sit_site_id AND c.week = g.week AND c.case_type = t.case_type AND c.age <= a.age
WHERE g.week + 6 + CAST(a.age AS INT) < DATE '2020-02-01'
GROUP BY 1, 2, 3, 4, 5
