WITH stints AS (
  SELECT s.cus_cust_id, u.p.ite_official_store_id AS store, u.p.fecha_desde AS d0, u.p.fecha_hasta AS d1,
         u.p.asesor_id AS asesor_id, u.p.asesor AS asesor
  FROM sellers s, UNNEST(s.portfolio) AS u(p)
), b AS (
  SELECT row_number() OVER () AS rid, b.* FROM bids b
  WHERE b.photo_id = 'TODATE' AND b.ite_gmv_flag = 1 AND b.mkt_marketplace_id = 'TM'
    AND b.tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
), credit AS (
  SELECT DISTINCT b.rid, g.asesor_id, g.asesor
  FROM b JOIN stints g ON g.cus_cust_id = b.cus_cust_id_sel AND g.store = coalesce(b.ite_official_store_id, 0)
    AND b.tim_day_winning_date BETWEEN g.d0 AND coalesce(g.d1, DATE '2020-02-02')
)
SELECT b.sit_site_id, c.asesor_id, c.asesor, count(*) AS lines, sum(b.bid_quantity_ok) AS si,
       sum(b.bid_quantity_ok * b.bid_base_current_price) AS gmv, count(DISTINCT b.cus_cust_id_sel) AS sellers
FROM credit c JOIN b ON b.rid = c.rid
GROUP BY 1, 2, 3
