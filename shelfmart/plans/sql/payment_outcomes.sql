WITH o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT odr_order_id, sit_site_id, odr_created_dt, odr_status_id, len(payments) AS payments,
       len(list_filter(payments, lambda p: p.pay_status_id = 'approved')) AS approved,
       len(list_filter(payments, lambda p: p.pay_status_id = 'rejected')) AS rejected,
       len(list_filter(payments, lambda p: p.pay_status_id = 'refunded')) AS refunded,
       list_min(list_transform(list_filter(payments, lambda p: p.pay_status_id = 'approved'), lambda p: p.pay_move_date)) AS first_approved,
       list_min(list_transform(list_filter(payments, lambda p: p.pay_status_id = 'approved'), lambda p: p.pay_move_date)) - odr_created_dt AS days_to_approval
FROM o
