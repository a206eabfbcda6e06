WITH spend AS (
  SELECT n.firm_id, CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS spend
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id GROUP BY n.firm_id
)
SELECT CAST(rn AS INTEGER) AS rank, s.firm_id, f.name, s.spend FROM (
  SELECT *, row_number() OVER (ORDER BY spend DESC, firm_id) AS rn FROM spend) s
LEFT JOIN firm f ON f.id = s.firm_id WHERE rn <= 100
