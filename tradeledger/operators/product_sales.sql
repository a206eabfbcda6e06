-- Per product: direct group names, stock, units sold and revenue.
WITH names AS (
  SELECT m.product_id, string_agg(DISTINCT g.name, ', ' ORDER BY g.name) AS groups
  FROM (SELECT DISTINCT product_id, group_id FROM product_product_group) m
  JOIN product_group g ON g.id = m.group_id
  GROUP BY m.product_id
), sold AS (
  SELECT product_id, sum(count) AS sold, sum(count * price) AS benefit
  FROM product_in_note GROUP BY product_id
)
SELECT p.id, p.name, p.articul, p.creator, n.groups, p.count AS stock,
       CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(s.benefit, 0) AS DECIMAL(31,2)) AS benefit
FROM product p LEFT JOIN sold s ON s.product_id = p.id LEFT JOIN names n ON n.product_id = p.id
