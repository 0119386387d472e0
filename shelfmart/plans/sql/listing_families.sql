WITH RECURSIVE links(catalog_item_id, sit_site_id, ite_item_id, ite_var_id, aud_ins_dt) AS (
  SELECT * FROM item_links
), e AS (
  SELECT sit_site_id, catalog_item_id AS a, ite_item_id AS b FROM links
  UNION SELECT sit_site_id, ite_item_id, catalog_item_id FROM links
), reach AS (
  SELECT sit_site_id, a AS node, a AS other FROM e
  UNION
  SELECT r.sit_site_id, r.node, e.b FROM reach r JOIN e ON e.sit_site_id = r.sit_site_id AND e.a = r.other
), fam AS (
  SELECT sit_site_id, node, min(other) AS family_id FROM reach GROUP BY 1, 2
)
SELECT sit_site_id, node AS ite_item_id, family_id, count(*) OVER (PARTITION BY sit_site_id, family_id) AS family_size FROM fam
