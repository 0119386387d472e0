WITH days AS (SELECT CAST(unnest(generate_series(DATE '2019-10-01', DATE '2020-01-31', INTERVAL 1 DAY)) AS DATE) AS day),
changes AS (
  SELECT DISTINCT ON (ite_item_id, sit_site_id, chg_dttm) * FROM listing_changes WHERE sit_site_id IN ('MLA', 'MLB', 'MLM')
), states AS (
  SELECT *, lead(CAST(chg_dttm AS DATE)) OVER (PARTITION BY ite_item_id, sit_site_id ORDER BY chg_dttm) AS next_day FROM changes
), offers AS (
  SELECT day, sit_site_id, ite_item_id, count(*) OVER (PARTITION BY day, sit_site_id, ctlg_prod_id) AS offers,
    rank() OVER (PARTITION BY day, sit_site_id, ctlg_prod_id ORDER BY ite_current_price) AS price_rank
  FROM states JOIN days ON day >= CAST(chg_dttm AS DATE) AND day < coalesce(next_day, DATE '9999-12-31')
  WHERE ite_status = 'active' AND ite_ll_flag = 1 AND ctlg_prod_id IS NOT NULL AND ite_current_price IS NOT NULL
), sales AS (
  SELECT tim_day_winning_date AS day, sit_site_id, ite_item_id, count(*) AS lines, sum(bid_quantity_ok) AS si,
    sum(bid_quantity_ok * bid_base_current_price) AS gmv
  FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM' GROUP BY ALL
)
SELECT sit_site_id, offers, price_rank, count(*) AS offer_days, coalesce(sum(lines), 0) AS lines, coalesce(sum(si), 0) AS si,
  coalesce(sum(gmv), 0) AS gmv
FROM offers LEFT JOIN sales USING (day, sit_site_id, ite_item_id) GROUP BY ALL
