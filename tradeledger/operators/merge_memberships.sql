WITH m AS (
  SELECT DISTINCT p.id AS product_id, g.id AS group_id
  FROM product p JOIN product_group g ON p.name LIKE '%' || g.name || '%'
)
SELECT product_id, group_id FROM product_product_group
UNION ALL
SELECT product_id, group_id FROM m
WHERE NOT EXISTS (SELECT 1 FROM product_product_group x WHERE x.product_id = m.product_id AND x.group_id = m.group_id)
