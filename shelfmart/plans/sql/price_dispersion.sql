WITH v AS (
  SELECT DISTINCT sit_site_id, ctlg_prod_id, ite_item_id, ite_current_price FROM item_photos
  WHERE photo_id = 'TODATE' AND ite_status = 'active' AND ctlg_prod_id IS NOT NULL AND ite_current_price IS NOT NULL
)
SELECT sit_site_id, ctlg_prod_id, count(DISTINCT ite_item_id) AS listings, min(ite_current_price) AS min_price,
       median(CAST(ite_current_price AS DOUBLE)) AS median_price, max(ite_current_price) AS max_price
FROM v GROUP BY 1, 2
