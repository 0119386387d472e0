WITH r AS (
  SELECT DISTINCT ite_item_id, sit_site_id, photo_id, ite_current_price FROM item_photos WHERE ite_current_price IS NOT NULL
), o AS (
  SELECT r.*, lag(ite_current_price) OVER (PARTITION BY ite_item_id, sit_site_id
         ORDER BY CASE WHEN photo_id = 'TODATE' THEN '999999' ELSE photo_id END, ite_current_price) AS prev_price
  FROM r
)
SELECT *, CASE WHEN prev_price IS NOT NULL AND prev_price <> 0
               THEN CAST(ite_current_price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) END AS change
FROM o
