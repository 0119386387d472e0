SELECT cus_cust_id_sel, sit_site_id, min(tim_day_winning_date) AS first_sale,
       min(CASE WHEN ite_catalog_listing = 1 THEN tim_day_winning_date END) AS first_bb_sale,
       min(CASE WHEN ite_catalog_listing = 1 THEN tim_day_winning_date END) - min(tim_day_winning_date) AS days_to_bb
FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1
GROUP BY 1, 2
