WITH spend AS (
  SELECT n.firm_id, CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS spend
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id GROUP BY n.firm_id
), items AS (
  SELECT r.firm_id, unnest(r.basket) AS raw FROM note_request r
), pairs AS (
  SELECT DISTINCT firm_id, TRY_CAST(regexp_extract(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$', 1) AS BIGINT) AS product_id,
         TRY_CAST(regexp_extract(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$', 2) AS INTEGER) AS q
  FROM items WHERE regexp_matches(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$')
), ok AS (SELECT DISTINCT firm_id, product_id FROM pairs WHERE product_id IS NOT NULL AND q IS NOT NULL)
SELECT ok.firm_id, ok.product_id,
  CAST(p.price - least(round(coalesce(s.spend, 0) * 0.001, 2), round(p.price * 0.08, 2)) AS DECIMAL(10,2)) AS price
FROM ok LEFT JOIN product p ON p.id = ok.product_id LEFT JOIN spend s ON s.firm_id = ok.firm_id
