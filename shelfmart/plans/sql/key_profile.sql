WITH g AS (
  SELECT 'catalog_products' AS table_name, 'sit_site_id,prd_product_id' AS column_group,
         count(*) AS n, max(CASE WHEN sit_site_id IS NULL OR prd_product_id IS NULL THEN 1 ELSE 0 END) AS has_null
  FROM catalog_products GROUP BY sit_site_id, prd_product_id
  UNION ALL
  SELECT 'product_status', 'sit_site_id,prd_product_id', count(*),
         max(CASE WHEN sit_site_id IS NULL OR prd_product_id IS NULL THEN 1 ELSE 0 END)
  FROM product_status GROUP BY sit_site_id, prd_product_id
  UNION ALL
  SELECT 'bids', 'sit_site_id,dom_domain_id,ctlg_prod_id', count(*),
         max(CASE WHEN sit_site_id IS NULL OR dom_domain_id IS NULL OR ctlg_prod_id IS NULL THEN 1 ELSE 0 END)
  FROM bids GROUP BY sit_site_id, dom_domain_id, ctlg_prod_id
  UNION ALL
  SELECT 'bids', 'cus_cust_id_sel', count(*), max(CASE WHEN cus_cust_id_sel IS NULL THEN 1 ELSE 0 END)
  FROM bids GROUP BY cus_cust_id_sel
  UNION ALL
  SELECT 'live_listings', 'sit_site_id,ctlg_prod_id,dom_domain_id', count(*),
         max(CASE WHEN sit_site_id IS NULL OR ctlg_prod_id IS NULL OR dom_domain_id IS NULL THEN 1 ELSE 0 END)
  FROM live_listings GROUP BY sit_site_id, ctlg_prod_id, dom_domain_id
  UNION ALL
  SELECT 'item_photos', 'ite_item_id,photo_id', count(*), max(CASE WHEN ite_item_id IS NULL OR photo_id IS NULL THEN 1 ELSE 0 END)
  FROM item_photos GROUP BY ite_item_id, photo_id
  UNION ALL
  SELECT 'order_cases', 'ord_order_id,sit_site_id', count(*),
         max(CASE WHEN ord_order_id IS NULL OR sit_site_id IS NULL THEN 1 ELSE 0 END)
  FROM order_cases GROUP BY ord_order_id, sit_site_id
  UNION ALL
  SELECT 'purchase_orders', 'odr_order_id', count(*), max(CASE WHEN odr_order_id IS NULL THEN 1 ELSE 0 END)
  FROM purchase_orders GROUP BY odr_order_id
)
SELECT table_name, column_group, sum(n) AS rows, coalesce(sum(CASE WHEN has_null = 1 THEN n END), 0) AS null_rows,
       count(*) AS distinct_values, max(n) AS max_rows_per_value
FROM g GROUP BY 1, 2
