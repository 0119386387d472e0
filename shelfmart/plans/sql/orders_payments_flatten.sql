WITH o AS (SELECT DISTINCT * FROM purchase_orders)
SELECT o.odr_order_id, o.sit_site_id, o.odr_created_dt, o.odr_status_id, o.odr_cancel_cause_id,
       u.p.pay_payment_id AS pay_payment_id, u.p.pay_move_date AS pay_move_date, u.p.pay_status_id AS pay_status_id
FROM o, UNNEST(o.payments) AS u(p)
UNION ALL
SELECT odr_order_id, sit_site_id, odr_created_dt, odr_status_id, odr_cancel_cause_id, NULL, NULL, NULL
FROM o WHERE len(payments) = 0 OR payments IS NULL
