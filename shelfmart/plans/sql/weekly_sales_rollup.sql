WITH s AS (
  SELECT date_trunc('week', tim_day_winning_date)::DATE AS week, sit_site_id, dom_domain_id, bid_quantity_ok AS q,
         bid_quantity_ok * bid_base_current_price AS v
  FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM'
)
SELECT 'domain' AS level, week, sit_site_id, dom_domain_id, count(*) AS lines, sum(q) AS si, sum(v) AS gmv FROM s GROUP BY 2, 3, 4
UNION ALL
SELECT 'site', week, sit_site_id, NULL, count(*), sum(q), sum(v) FROM s GROUP BY 2, 3
UNION ALL
SELECT 'week', week, NULL, NULL, count(*), sum(q), sum(v) FROM s GROUP BY 2
