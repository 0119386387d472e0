WITH live AS (
  SELECT tim_day, sit_site_id, cus_cust_id_sel, sum(livelistings) AS ll, sum(livelistings_catalog) AS ll_bb
  FROM live_listings WHERE tim_day < DATE '2020-02-01' GROUP BY ALL
), candidates AS (
  SELECT tim_day, sit_site_id, cus_cust_id_sel,
    count(DISTINCT ite_item_id) FILTER (ite_opt_elegible = 1 AND ite_var_opt_competing = 0) AS ll_optineables
  FROM optin_history WHERE tim_day < DATE '2020-02-01' GROUP BY ALL
)
SELECT * FROM live FULL JOIN candidates USING (tim_day, sit_site_id, cus_cust_id_sel)
