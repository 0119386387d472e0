WITH s AS (
  SELECT DISTINCT ite_item_id, sit_site_id, ite_current_price, ite_status, ite_item_title, ite_catalog_listing,
         CASE WHEN photo_id = '202001' THEN 'old' ELSE 'new' END AS side
  FROM item_photos WHERE photo_id IN ('202001', 'TODATE')
), f AS (
  SELECT ite_item_id, sit_site_id, side, 'price' AS field, coalesce(CAST(ite_current_price AS VARCHAR), '') AS v FROM s
  UNION ALL SELECT ite_item_id, sit_site_id, side, 'status', coalesce(ite_status, '') FROM s
  UNION ALL SELECT ite_item_id, sit_site_id, side, 'title', coalesce(ite_item_title, '') FROM s
  UNION ALL SELECT ite_item_id, sit_site_id, side, 'catalog_listing', coalesce(CAST(ite_catalog_listing AS VARCHAR), '') FROM s
), agg AS (
  SELECT ite_item_id, sit_site_id, field,
         array_to_string(list_sort(list_distinct(list(v) FILTER (WHERE side = 'old'))), '|') AS old_value,
         array_to_string(list_sort(list_distinct(list(v) FILTER (WHERE side = 'new'))), '|') AS new_value,
         bool_or(side = 'old') AS in_old, bool_or(side = 'new') AS in_new
  FROM f GROUP BY 1, 2, 3
)
SELECT DISTINCT ite_item_id, sit_site_id, CASE WHEN in_new THEN 'added' ELSE 'removed' END AS change,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM agg WHERE NOT (in_old AND in_new)
UNION ALL
SELECT ite_item_id, sit_site_id, field, old_value, new_value FROM agg
WHERE in_old AND in_new AND old_value <> new_value
