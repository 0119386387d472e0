WITH b AS (
  SELECT b.*, EXISTS (SELECT 1 FROM catalog_products c WHERE c.sit_site_id = b.sit_site_id
                        AND trim(c.sit_site_id) || CAST(c.prd_product_id AS VARCHAR) = b.ite_catalog_product_id_str) AS matched
  FROM bids b
  WHERE b.photo_id = 'TODATE' AND b.ite_gmv_flag = 1 AND b.tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
)
SELECT sit_site_id, dom_domain_id, sum(bid_quantity_ok * bid_base_current_price) AS gmv,
       coalesce(sum(CASE WHEN matched THEN bid_quantity_ok * bid_base_current_price END), 0) AS matched_gmv,
       CASE WHEN sum(bid_quantity_ok * bid_base_current_price) <> 0 THEN
         CAST(coalesce(sum(CASE WHEN matched THEN bid_quantity_ok * bid_base_current_price END), 0) AS DOUBLE)
         / CAST(sum(bid_quantity_ok * bid_base_current_price) AS DOUBLE) END AS coverage
FROM b GROUP BY 1, 2
