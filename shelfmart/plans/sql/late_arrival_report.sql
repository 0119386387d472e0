SELECT tim_day_winning_date, count(*) AS rows,
       count(CASE WHEN CAST(aud_ins_dttm AS DATE) - tim_day_winning_date > 1 THEN 1 END) AS late_rows,
       max(CAST(aud_ins_dttm AS DATE) - tim_day_winning_date) AS max_lag,
       count(CASE WHEN CAST(aud_ins_dttm AS DATE) - tim_day_winning_date > 1 THEN 1 END) / count(*) AS late_share
FROM bids GROUP BY 1
