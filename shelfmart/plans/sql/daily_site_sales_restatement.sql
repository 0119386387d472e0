WITH days AS (
  SELECT DISTINCT tim_day_winning_date FROM bids
  WHERE aud_ins_dttm > TIMESTAMP '2020-01-25 00:00:00' AND aud_ins_dttm <= TIMESTAMP '2020-02-01 00:00:00'
)
SELECT b.tim_day_winning_date, b.sit_site_id, count(*) AS lines, sum(b.bid_quantity_ok) AS si,
       sum(b.bid_quantity_ok * b.bid_base_current_price) AS gmv
FROM bids b JOIN days d ON d.tim_day_winning_date = b.tim_day_winning_date
WHERE b.aud_ins_dttm <= TIMESTAMP '2020-02-01 00:00:00' AND b.photo_id = 'TODATE' AND b.ite_gmv_flag = 1
  AND b.mkt_marketplace_id = 'TM'
GROUP BY 1, 2
