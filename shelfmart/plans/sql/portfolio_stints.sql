WITH s AS (
  SELECT s.cus_cust_id, s.sit_site_id, u.p.ite_official_store_id AS ite_official_store_id, u.p.fecha_desde AS fecha_desde,
         u.p.fecha_hasta AS fecha_hasta, u.p.asesor AS asesor, u.p.asesor_id AS asesor_id, u.p.tipofoco AS tipofoco,
         row_number() OVER () AS rid
  FROM sellers s, UNNEST(s.portfolio) AS u(p)
)
SELECT a.cus_cust_id, a.sit_site_id, a.ite_official_store_id, a.fecha_desde, a.fecha_hasta, a.asesor, a.asesor_id, a.tipofoco,
       a.fecha_hasta IS NULL AS is_current,
       EXISTS (SELECT 1 FROM s b WHERE b.rid <> a.rid AND b.cus_cust_id = a.cus_cust_id
                 AND b.ite_official_store_id IS NOT DISTINCT FROM a.ite_official_store_id
                 AND b.fecha_desde <= coalesce(a.fecha_hasta, DATE '9999-12-31')
                 AND a.fecha_desde <= coalesce(b.fecha_hasta, DATE '9999-12-31')) AS overlaps
FROM s a
