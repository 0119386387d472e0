WITH keys AS (SELECT DISTINCT trim(sit_site_id) || CAST(prd_product_id AS VARCHAR) AS k FROM catalog_products),
cat AS (SELECT DISTINCT prd_product_id, sit_site_id FROM catalog_products)
SELECT 'bids' AS table_name, 'null_domain' AS check_name, count(CASE WHEN dom_domain_id IS NULL THEN 1 END) AS violations,
       count(*) AS table_rows FROM bids
UNION ALL
SELECT 'bids', 'product_string_mismatch',
       count(CASE WHEN ctlg_prod_id IS NOT NULL AND (ite_catalog_product_id_str IS NULL
                  OR ite_catalog_product_id_str <> sit_site_id || CAST(ctlg_prod_id AS VARCHAR)) THEN 1 END), count(*) FROM bids
UNION ALL
SELECT 'bids', 'exact_repeat', (SELECT count(*) FROM bids) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bids)),
       (SELECT count(*) FROM bids)
UNION ALL
SELECT 'bids', 'late_load', count(CASE WHEN CAST(aud_ins_dttm AS DATE) - tim_day_winning_date > 1 THEN 1 END), count(*) FROM bids
UNION ALL
SELECT 'bids', 'orphan_order',
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.odr_order_id = b.ord_order_id) THEN 1 END), count(*)
FROM bids b
UNION ALL
SELECT 'item_photos', 'no_current_photo',
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM item_photos c WHERE c.ite_item_id = i.ite_item_id AND c.photo_id = 'TODATE')
             THEN 1 END), count(*)
FROM item_photos i
UNION ALL
SELECT 'catalog_products', 'duplicate_key', (SELECT count(*) FROM catalog_products) - (SELECT count(*) FROM cat),
       (SELECT count(*) FROM catalog_products)
UNION ALL
SELECT 'catalog_products', 'dangling_parent',
       count(CASE WHEN prd_parent_id IS NOT NULL AND prd_parent_id NOT IN (SELECT k FROM keys WHERE k IS NOT NULL) THEN 1 END),
       count(*)
FROM catalog_products
UNION ALL
SELECT 'product_status', 'duplicate_key',
       (SELECT count(*) FROM product_status) - (SELECT count(*) FROM (SELECT DISTINCT prd_product_id, sit_site_id FROM product_status)),
       (SELECT count(*) FROM product_status)
UNION ALL
SELECT 'product_status', 'orphan_product',
       count(CASE WHEN NOT EXISTS (SELECT 1 FROM cat WHERE cat.prd_product_id = s.prd_product_id AND cat.sit_site_id = s.sit_site_id)
             THEN 1 END), count(*)
FROM product_status s
UNION ALL
SELECT 'order_cases', 'site_mismatch',
       count(CASE WHEN EXISTS (SELECT 1 FROM purchase_orders o WHERE o.odr_order_id = x.ord_order_id)
                   AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.odr_order_id = x.ord_order_id
                                     AND o.sit_site_id = x.sit_site_id) THEN 1 END), count(*)
FROM order_cases x
UNION ALL
SELECT 'live_listings', 'catalog_over_total', count(CASE WHEN livelistings_catalog > livelistings THEN 1 END), count(*)
FROM live_listings
