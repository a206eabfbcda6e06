-- Sales of the twelve months before 2024-07-01.
WITH sold AS (
  SELECT l.product_id, sum(l.count) AS units
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id
  WHERE n.order_date >= DATE '2023-07-01' AND n.order_date < DATE '2024-07-01'
  GROUP BY l.product_id
)
SELECT p.id AS product_id, p.name, p.count AS stock,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.units, 0) AS DOUBLE) / 12 AS monthly_rate,
       CASE WHEN s.units > 0 THEN CAST(p.count AS DOUBLE) * 12 / CAST(s.units AS DOUBLE) END AS months_of_cover
FROM product p LEFT JOIN sold s ON s.product_id = p.id
