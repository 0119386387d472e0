WITH c AS (
  SELECT * FROM order_cases
  WHERE case_type = 'claim' AND CAST(case_created_dttm AS DATE) BETWEEN DATE '2019-11-03' AND DATE '2020-01-31'
)
SELECT sit_site_id, cla_reason_detail, count(*) AS claims, count(DISTINCT ord_order_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY sit_site_id) AS share
FROM c GROUP BY 1, 2
