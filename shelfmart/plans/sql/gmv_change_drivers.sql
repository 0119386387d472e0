WITH sold AS (
  SELECT CAST(date_trunc('week', tim_day_winning_date) AS DATE) AS week, sit_site_id, coalesce(dom_domain_id, '(none)') AS dom,
    coalesce(ctlg_prod_id, -1) AS prod, sum(bid_quantity_ok) AS u, sum(bid_quantity_ok * bid_base_current_price) AS v
  FROM bids
  WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM' AND sit_site_id IN ('MLA', 'MLB', 'MLM')
    AND bid_quantity_ok > 0 AND bid_base_current_price IS NOT NULL
    AND tim_day_winning_date BETWEEN DATE '2019-10-07' AND DATE '2020-01-26'
  GROUP BY ALL
), earlier AS (SELECT CAST(week + 7 AS DATE) AS week, sit_site_id, dom, prod, u AS u0, v AS v0 FROM sold),
pairs AS (
  SELECT * FROM sold FULL JOIN earlier USING (week, sit_site_id, dom, prod)
  WHERE week BETWEEN DATE '2019-10-14' AND DATE '2020-01-20'
)
SELECT week, sit_site_id, nullif(dom, '(none)') AS dom_domain_id, coalesce(sum(v), 0) AS gmv, coalesce(sum(v0), 0) AS gmv_prev,
  coalesce(sum(CAST(v0 AS DOUBLE) * (u / u0 - 1)) FILTER (prod <> -1), 0) AS units_effect,
  coalesce(sum(CAST(v AS DOUBLE) - CAST(v0 AS DOUBLE) * (u / u0)) FILTER (prod <> -1), 0) AS price_effect,
  coalesce(sum(v) FILTER (prod <> -1 AND u0 IS NULL), 0) AS started,
  coalesce(-sum(v0) FILTER (prod <> -1 AND u IS NULL), 0) AS stopped,
  coalesce(sum(coalesce(v, 0) - coalesce(v0, 0)) FILTER (prod = -1), 0) AS no_product
FROM pairs GROUP BY ALL
