WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.manager_id, n.order_date, n.payment_date,
         count(l.note_id) AS line_count, coalesce(sum(l.count), 0) AS units,
         CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY n.id, n.firm_id, n.manager_id, n.order_date, n.payment_date
)
SELECT manager_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS notes,
       count(DISTINCT firm_id) AS firms, CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) AS revenue
FROM nt WHERE order_date IS NOT NULL GROUP BY 1, 2
