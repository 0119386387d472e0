SELECT tim_day_winning_date, sit_site_id, dom_domain_id, count(*) AS lines, sum(bid_quantity_ok) AS si,
       sum(bid_quantity_ok * bid_base_current_price) AS gmv,
       sum(CASE WHEN ite_catalog_listing = 1 THEN bid_quantity_ok * bid_base_current_price END) AS gmv_bb,
       count(DISTINCT cus_cust_id_sel) AS sellers,
       count(DISTINCT CASE WHEN ite_catalog_listing = 1 THEN cus_cust_id_sel END) AS sellers_bb
FROM bids WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1
GROUP BY 1, 2, 3
