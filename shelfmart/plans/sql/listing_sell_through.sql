WITH l AS (
  SELECT DISTINCT ite_item_id, sit_site_id, ite_auction_start FROM item_photos
  WHERE photo_id = 'TODATE' AND ite_auction_start BETWEEN DATE '2019-10-01' AND DATE '2020-01-24'
), s AS (
  SELECT l.*, EXISTS (SELECT 1 FROM bids b WHERE b.ite_item_id = l.ite_item_id AND b.sit_site_id = l.sit_site_id
                        AND b.photo_id = 'TODATE' AND b.ite_gmv_flag = 1
                        AND b.tim_day_winning_date BETWEEN l.ite_auction_start AND l.ite_auction_start + 7) AS sold
  FROM l
)
SELECT sit_site_id, date_trunc('week', ite_auction_start)::DATE AS week, count(*) AS listings,
       count(CASE WHEN sold THEN 1 END) AS sold, count(CASE WHEN sold THEN 1 END) / count(*) AS sell_through
FROM s GROUP BY 1, 2
