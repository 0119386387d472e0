WITH d AS (
  SELECT sit_site_id, tim_day_winning_date, sum(bid_quantity_ok * bid_base_current_price) AS gmv_day
  FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND mkt_marketplace_id = 'TM'
  GROUP BY 1, 2
)
SELECT a.sit_site_id, a.tim_day_winning_date, a.gmv_day, sum(b.gmv_day) AS gmv_mtd
FROM d a JOIN d b ON a.sit_site_id = b.sit_site_id AND b.tim_day_winning_date <= a.tim_day_winning_date
  AND date_trunc('month', b.tim_day_winning_date) = date_trunc('month', a.tim_day_winning_date)
GROUP BY 1, 2, 3
