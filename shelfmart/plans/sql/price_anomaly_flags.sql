WITH l AS (
  SELECT bid_id, sit_site_id, ctlg_prod_id, bid_base_current_price FROM bids
  WHERE photo_id = 'TODATE' AND tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
    AND ctlg_prod_id IS NOT NULL AND bid_base_current_price IS NOT NULL
), m AS (
  SELECT sit_site_id, ctlg_prod_id, median(CAST(bid_base_current_price AS DOUBLE)) AS median_price FROM l
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT l.bid_id, l.sit_site_id, l.ctlg_prod_id, l.bid_base_current_price, m.median_price,
       CAST(l.bid_base_current_price AS DOUBLE) / m.median_price AS ratio
FROM l JOIN m ON m.sit_site_id = l.sit_site_id AND m.ctlg_prod_id = l.ctlg_prod_id
WHERE CAST(l.bid_base_current_price AS DOUBLE) > 3 * m.median_price OR CAST(l.bid_base_current_price AS DOUBLE) < m.median_price / 3
