WITH firsts AS (
  SELECT firm_id, id AS note_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY firm_id ORDER BY order_date, id) AS rn
    FROM delivery_note WHERE order_date IS NOT NULL) WHERE rn = 1
)
SELECT f.firm_id, f.note_id, f.order_date,
       (SELECT CAST(sum(l.count * l.price) AS DECIMAL(31,2)) FROM product_in_note l WHERE l.note_id = f.note_id) AS amount
FROM firsts f
