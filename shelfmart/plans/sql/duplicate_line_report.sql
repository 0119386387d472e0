WITH multi AS (SELECT bid_id FROM bids GROUP BY 1 HAVING count(DISTINCT photo_id) > 1),
d AS (SELECT tim_day_winning_date, photo_id, count(*) AS rows FROM bids GROUP BY 1, 2),
x AS (SELECT tim_day_winning_date, photo_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bids) GROUP BY 1, 2),
m AS (
  SELECT tim_day_winning_date, photo_id, count(DISTINCT bid_id) AS multi_photo_lines FROM bids
  WHERE bid_id IN (SELECT bid_id FROM multi) GROUP BY 1, 2
)
SELECT d.tim_day_winning_date, d.photo_id, d.rows, x.distinct_rows, d.rows - x.distinct_rows AS repeated_rows,
       coalesce(m.multi_photo_lines, 0) AS multi_photo_lines
FROM d JOIN x USING (tim_day_winning_date, photo_id) LEFT JOIN m USING (tim_day_winning_date, photo_id)
