WITH o AS (SELECT DISTINCT * FROM purchase_orders),
c AS (SELECT DISTINCT ord_order_id, sit_site_id FROM order_cases WHERE case_type = 'cancellation'),
j AS (
  SELECT o.odr_order_id, o.sit_site_id, o.odr_status_id, c.ord_order_id IS NOT NULL AS has_case,
         coalesce(len(list_filter(o.payments, lambda p: p.pay_status_id = 'approved')) > 0, false) AS approved
  FROM o LEFT JOIN c ON c.ord_order_id = o.odr_order_id AND c.sit_site_id = o.sit_site_id
)
SELECT odr_order_id, sit_site_id, odr_status_id, 'cancelled_without_case' AS issue FROM j
WHERE odr_status_id = 'cancelled' AND NOT has_case
UNION ALL
SELECT odr_order_id, sit_site_id, odr_status_id, 'case_without_cancel' FROM j
WHERE has_case AND odr_status_id IS DISTINCT FROM 'cancelled'
UNION ALL
SELECT odr_order_id, sit_site_id, odr_status_id, 'paid_without_payment' FROM j WHERE odr_status_id = 'paid' AND NOT approved
