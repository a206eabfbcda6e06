WITH kept AS (SELECT id AS old_id, min(id) OVER (PARTITION BY name) AS id FROM product)
SELECT min(p.id) AS id, p.name, count(*) - 1 AS merged, CAST(sum(p.count) AS BIGINT) AS stock,
  (SELECT count(*) FROM product_in_note l JOIN kept k ON k.old_id = l.product_id WHERE k.id = min(p.id)) AS lines,
  (SELECT count(*) FROM product_product_group g JOIN kept k ON k.old_id = g.product_id WHERE k.id = min(p.id)) AS memberships
FROM product p GROUP BY p.name
