WITH totals AS (
  SELECT n.id, n.firm_id, n.order_date, n.payment_date,
         CAST(coalesce(sum(l.count * l.price), 0) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY ALL
), entries AS (
  SELECT firm_id, order_date AS entry_date, id AS note_id, 'charge' AS kind, amount FROM totals
  UNION ALL
  SELECT firm_id, payment_date, id, 'payment', -amount FROM totals WHERE payment_date IS NOT NULL
)
SELECT *, CAST(sum(amount) OVER (
  PARTITION BY firm_id ORDER BY entry_date NULLS FIRST, note_id, kind ROWS UNBOUNDED PRECEDING
) AS DECIMAL(31,2)) AS balance
FROM entries
