SELECT tim_day, sit_site_id, count(DISTINCT (ite_item_id, ite_var_id)) AS variations, count(DISTINCT ite_item_id) AS items,
       count(DISTINCT CASE WHEN ite_opt_elegible = 1 THEN (ite_item_id, ite_var_id) END) AS eligible,
       count(DISTINCT CASE WHEN ite_var_opt_ready_for_optin = 1 THEN (ite_item_id, ite_var_id) END) AS ready,
       count(DISTINCT CASE WHEN ite_var_opt_competing = 1 THEN (ite_item_id, ite_var_id) END) AS competing
FROM optin_history GROUP BY 1, 2
