WITH u AS (
  SELECT tim_day_winning_date, sit_site_id, cus_cust_id_sel, sum(bid_quantity_ok) AS units
  FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 GROUP BY 1, 2, 3
), d AS (
  SELECT tim_day_winning_date, sit_site_id, max(units) AS top_units, sum(units) AS total_units FROM u GROUP BY 1, 2
)
SELECT d.tim_day_winning_date, d.sit_site_id, d.top_units,
       (SELECT count(*) FROM u WHERE u.tim_day_winning_date = d.tim_day_winning_date AND u.sit_site_id = d.sit_site_id
          AND u.units = d.top_units) AS top_sellers,
       d.total_units, CASE WHEN d.total_units <> 0 THEN d.top_units / d.total_units END AS top_share
FROM d
