WITH s AS (
  SELECT sit_site_id, dom_domain_id, cus_cust_id_sel, coalesce(sum(bid_quantity_ok * bid_base_current_price), 0) AS gmv
  FROM bids
  WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM'
    AND tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
  GROUP BY 1, 2, 3
), r AS (
  SELECT s.*, rank() OVER (PARTITION BY sit_site_id, dom_domain_id ORDER BY gmv DESC) AS rk FROM s
)
SELECT sit_site_id, dom_domain_id, count(*) AS sellers, sum(gmv) AS gmv,
       sum(CASE WHEN rk <= 10 THEN gmv END) AS top10_gmv,
       CASE WHEN sum(gmv) <> 0 THEN CAST(sum(CASE WHEN rk <= 10 THEN gmv END) AS DOUBLE) / CAST(sum(gmv) AS DOUBLE) END AS top10_share
FROM r GROUP BY 1, 2
