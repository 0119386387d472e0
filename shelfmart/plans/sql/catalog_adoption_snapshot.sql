WITH i AS (
  SELECT sit_site_id, ite_dom_domain_id, ite_item_id, max(CASE WHEN ctlg_prod_id IS NOT NULL THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN ite_catalog_listing = 1 THEN 1 ELSE 0 END) AS c
  FROM item_photos WHERE photo_id = 'TODATE' AND ite_status = 'active' GROUP BY 1, 2, 3
)
SELECT sit_site_id, ite_dom_domain_id, count(*) AS listings, sum(p) AS with_product, sum(c) AS catalog_listings,
       sum(c) / count(*) AS adoption
FROM i GROUP BY 1, 2
