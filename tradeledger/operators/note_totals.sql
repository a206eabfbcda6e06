WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.manager_id, n.order_date, n.payment_date,
         count(l.note_id) AS line_count, coalesce(sum(l.count), 0) AS units,
         CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY n.id, n.firm_id, n.manager_id, n.order_date, n.payment_date
)
SELECT note_id, firm_id, order_date, payment_date IS NOT NULL AS paid,
       CAST(line_count AS BIGINT) AS line_count, CAST(units AS BIGINT) AS units, amount FROM nt
