WITH known AS (
  SELECT ite_item_id, sit_site_id, min(tim_day) AS seen, min(tim_day) FILTER (ite_var_opt_competing = 1) AS start FROM optin_history GROUP BY ALL
), l AS (
  SELECT * FROM known WHERE seen < start AND start BETWEEN DATE '2019-10-15' AND DATE '2020-01-17'
), links(catalog_item_id, sit_site_id, ite_item_id) AS (
  SELECT DISTINCT COLUMNS(*) FROM (SELECT * EXCLUDE (ite_var_id, aud_ins_dt) FROM item_links)
), b AS (
  SELECT * FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1
), own AS (
  SELECT l.sit_site_id, b.tim_day_winning_date - start AS day_offset, bid_quantity_ok AS q, bid_quantity_ok * bid_base_current_price AS v
  FROM l JOIN b ON b.ite_item_id = l.ite_item_id AND b.sit_site_id = l.sit_site_id
), linked AS (
  SELECT l.sit_site_id, b.tim_day_winning_date - start AS day_offset, bid_quantity_ok AS q, bid_quantity_ok * bid_base_current_price AS v
  FROM l JOIN links k ON k.ite_item_id = l.ite_item_id AND k.sit_site_id = l.sit_site_id AND k.catalog_item_id <> l.ite_item_id
  JOIN b ON b.ite_item_id = k.catalog_item_id AND b.sit_site_id = l.sit_site_id
)
SELECT s.sit_site_id, d.day_offset, s.listings,
       coalesce((SELECT sum(q) FROM own WHERE own.sit_site_id = s.sit_site_id AND own.day_offset = d.day_offset), 0) AS si,
       coalesce((SELECT sum(v) FROM own WHERE own.sit_site_id = s.sit_site_id AND own.day_offset = d.day_offset), 0) AS gmv,
       coalesce((SELECT sum(q) FROM linked k WHERE k.sit_site_id = s.sit_site_id AND k.day_offset = d.day_offset), 0) AS si_linked,
       coalesce((SELECT sum(v) FROM linked k WHERE k.sit_site_id = s.sit_site_id AND k.day_offset = d.day_offset), 0) AS gmv_linked
FROM (SELECT sit_site_id, count(*) AS listings FROM l GROUP BY ALL) s CROSS JOIN range(-14, 15) d(day_offset)
