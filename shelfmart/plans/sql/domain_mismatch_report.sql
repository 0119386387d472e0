SELECT DISTINCT s.sit_site_id, s.prd_product_id, s.dom_domain_id AS status_domain, c.dom_domain_id AS catalog_domain, s.status
FROM product_status s JOIN catalog_products c ON c.prd_product_id = s.prd_product_id AND c.sit_site_id = s.sit_site_id
WHERE s.dom_domain_id IS DISTINCT FROM c.dom_domain_id
