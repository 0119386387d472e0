WITH w AS (
  SELECT DISTINCT sit_site_id, prd_product_id, ite_price_winner AS precio_win_bb FROM product_status
  WHERE status = 'active' AND ite_price_winner IS NOT NULL
), v AS (
  SELECT sit_site_id, ctlg_prod_id, min(ite_current_price) AS precio_vip FROM item_photos
  WHERE sit_site_id IN ('MLA', 'MLB', 'MLM') AND photo_id = 'TODATE' AND ite_catalog_listing = 0 AND ite_status = 'active'
    AND ite_ll_flag = 1 AND ite_auction_start >= DATE '2019-05-28' AND ite_condition = 'new'
  GROUP BY 1, 2
), c AS (
  SELECT sit_site_id, prd_product_id, min(comp_item_price) AS precio_comp FROM competitor_prices WHERE photo_id = 'TODATE'
  GROUP BY 1, 2
)
SELECT w.sit_site_id, w.prd_product_id, w.precio_win_bb, v.precio_vip, c.precio_comp,
       (CAST(w.precio_win_bb AS DOUBLE) - CAST(v.precio_vip AS DOUBLE)) / CAST(v.precio_vip AS DOUBLE) AS gap_vip,
       CASE WHEN c.precio_comp > 0 THEN (CAST(w.precio_win_bb AS DOUBLE) - CAST(c.precio_comp AS DOUBLE)) / CAST(c.precio_comp AS DOUBLE) END AS gap_comp
FROM w JOIN v ON v.sit_site_id = w.sit_site_id AND v.ctlg_prod_id = w.prd_product_id
LEFT JOIN c ON c.sit_site_id = w.sit_site_id AND c.prd_product_id = w.prd_product_id
WHERE v.precio_vip IS NOT NULL AND v.precio_vip > 0
