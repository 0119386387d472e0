WITH p AS (
  SELECT sit_site_id, ctlg_prod_id, coalesce(sum(bid_quantity_ok * bid_base_current_price), 0) AS gmv,
         sum(bid_quantity_ok) AS si, count(DISTINCT cus_cust_id_sel) AS sellers
  FROM bids
  WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
    AND ctlg_prod_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT p.*, (SELECT count(*) FROM p q WHERE q.sit_site_id = p.sit_site_id AND q.gmv > p.gmv) + 1 AS rank FROM p
)
SELECT * FROM r WHERE rank <= 20
