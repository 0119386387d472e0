WITH days AS (
  SELECT CAST(d AS DATE) AS tim_day, s.sit_site_id
  FROM range(DATE '2019-10-01', DATE '2020-02-01', INTERVAL 1 DAY) AS t(d),
       (VALUES ('MLA'), ('MLB'), ('MLM')) AS s(sit_site_id)
), n AS (
  SELECT ite_auction_start AS day, sit_site_id, count(DISTINCT ite_item_id) AS nol FROM item_photos
  WHERE photo_id = 'TODATE' GROUP BY 1, 2
)
SELECT d.tim_day, d.sit_site_id, coalesce((SELECT nol FROM n WHERE n.day = d.tim_day AND n.sit_site_id = d.sit_site_id), 0) AS nol,
       coalesce((SELECT sum(nol) FROM n WHERE n.sit_site_id = d.sit_site_id AND n.day BETWEEN d.tim_day - 6 AND d.tim_day), 0) / 7.0 AS avg_7d
FROM days d
