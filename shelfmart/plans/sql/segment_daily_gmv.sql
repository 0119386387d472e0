WITH stints AS (
  SELECT s.cus_cust_id, u.p.ite_official_store_id AS store, u.p.fecha_desde AS d0, u.p.fecha_hasta AS d1
  FROM sellers s, UNNEST(s.portfolio) AS u(p)
), b AS (
  SELECT b.*, coalesce(b.ite_official_store_id, 0) AS store,
         EXISTS (SELECT 1 FROM stints g WHERE g.cus_cust_id = b.cus_cust_id_sel AND g.store = coalesce(b.ite_official_store_id, 0)
                 AND b.tim_day_winning_date BETWEEN g.d0 AND coalesce(g.d1, DATE '2020-02-02')) AS managed
  FROM bids b
  WHERE b.photo_id = 'TODATE' AND b.ite_gmv_flag = 1 AND b.mkt_marketplace_id = 'TM'
    AND b.tim_day_winning_date BETWEEN DATE '2019-11-03' AND DATE '2020-01-31'
)
SELECT tim_day_winning_date, sit_site_id,
       CASE WHEN store > 0 THEN 'TIENDA OFICIAL' WHEN store = 0 AND managed THEN 'CARTERA GESTIONADA' ELSE 'LONG TAIL' END AS segmento,
       count(*) AS lines, sum(bid_quantity_ok * bid_current_price) AS gmv
FROM b GROUP BY 1, 2, 3
