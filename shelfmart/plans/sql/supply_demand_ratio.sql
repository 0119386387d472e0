WITH d AS (
  SELECT tim_day_winning_date AS tim_day, sit_site_id, dom_domain_id, sum(bid_quantity_ok) AS si FROM bids
  WHERE photo_id = 'TODATE' AND ite_gmv_flag = 1 AND tim_day_winning_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
    AND sit_site_id IN ('MLA', 'MLB', 'MLM') AND dom_domain_id IS NOT NULL
  GROUP BY 1, 2, 3
), l AS (
  SELECT tim_day, sit_site_id, dom_domain_id, sum(livelistings) AS ll FROM live_listings
  WHERE tim_day BETWEEN DATE '2020-01-01' AND DATE '2020-01-31' AND sit_site_id IN ('MLA', 'MLB', 'MLM') AND dom_domain_id IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT coalesce(d.tim_day, l.tim_day) AS tim_day, coalesce(d.sit_site_id, l.sit_site_id) AS sit_site_id,
       coalesce(d.dom_domain_id, l.dom_domain_id) AS dom_domain_id, coalesce(d.si, 0) AS si, coalesce(l.ll, 0) AS ll,
       CASE WHEN coalesce(l.ll, 0) <> 0 THEN coalesce(d.si, 0) / l.ll END AS units_per_listing
FROM d FULL OUTER JOIN l ON d.tim_day = l.tim_day AND d.sit_site_id = l.sit_site_id AND d.dom_domain_id = l.dom_domain_id
