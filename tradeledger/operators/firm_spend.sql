WITH spend AS (
  SELECT n.firm_id, CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS spend
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id GROUP BY n.firm_id
)
SELECT firm_id, spend FROM spend
