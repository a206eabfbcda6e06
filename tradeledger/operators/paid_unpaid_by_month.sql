WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.manager_id, n.order_date, n.payment_date,
         count(l.note_id) AS line_count, coalesce(sum(l.count), 0) AS units,
         CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY n.id, n.firm_id, n.manager_id, n.order_date, n.payment_date
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) FILTER (WHERE payment_date IS NOT NULL) AS paid_notes,
       count(*) FILTER (WHERE payment_date IS NULL) AS unpaid_notes,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_date IS NOT NULL), 0) AS DECIMAL(31,2)) AS paid_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_date IS NULL), 0) AS DECIMAL(31,2)) AS unpaid_amount
FROM nt WHERE order_date IS NOT NULL GROUP BY 1
