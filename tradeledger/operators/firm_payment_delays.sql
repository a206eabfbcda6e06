-- As of 2024-07-01; overdue after 30 days.
WITH nt AS (
  SELECT n.id, n.firm_id, n.order_date, n.payment_date,
         (SELECT sum(l.count * l.price) FROM product_in_note l WHERE l.note_id = n.id) AS amount
  FROM delivery_note n WHERE n.order_date IS NOT NULL
)
SELECT firm_id,
       count(payment_date) AS paid_notes,
       avg(date_diff('day', order_date, payment_date)) AS avg_days_to_pay,
       CAST(max(date_diff('day', order_date, payment_date)) AS INTEGER) AS max_days_to_pay,
       count(*) FILTER (WHERE payment_date IS NULL AND date_diff('day', order_date, DATE '2024-07-01') > 30) AS overdue_notes,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_date IS NULL AND date_diff('day', order_date, DATE '2024-07-01') > 30), 0) AS DECIMAL(31,2)) AS overdue_amount
FROM nt GROUP BY firm_id
