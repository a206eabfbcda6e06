WITH notes AS (
  SELECT n.id, n.firm_id, sum(l.count * l.price) AS amount
  FROM delivery_note n JOIN product_in_note l ON l.note_id = n.id GROUP BY ALL
), history AS (
  SELECT id, firm_id, CAST(coalesce(sum(amount) OVER (
    PARTITION BY firm_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ), 0) AS DECIMAL(31,2)) AS spend_before
  FROM notes
), checked AS (
  SELECT h.id, sum(l.count * l.price) AS charged,
    sum(l.count * (p.price - least(round(h.spend_before * 0.001, 2), round(p.price * 0.08, 2)))) AS due
  FROM history h JOIN product_in_note l ON l.note_id = h.id JOIN product p ON p.id = l.product_id AND p.price > 0
  GROUP BY h.id
)
SELECT h.id AS note_id, h.firm_id, h.spend_before, c.charged, c.due, c.charged - c.due AS difference
FROM history h LEFT JOIN checked c ON c.id = h.id
