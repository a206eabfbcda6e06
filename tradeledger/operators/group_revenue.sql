WITH RECURSIVE links AS (
  SELECT c.id AS child, c.parent_group_id AS parent FROM product_group c
  WHERE c.parent_group_id IN (SELECT id FROM product_group WHERE id IS NOT NULL)
), closure(ancestor_id, descendant_id, distance) AS (
  SELECT id, id, 0 FROM product_group
  UNION ALL
  SELECT l.parent, c.descendant_id, c.distance + 1 FROM closure c JOIN links l ON l.child = c.ancestor_id
), sp AS (
  SELECT DISTINCT c.ancestor_id AS group_id, m.product_id
  FROM closure c JOIN product_product_group m ON m.group_id = c.descendant_id
), ps AS (
  SELECT product_id, sum(count) AS units, sum(count * price) AS revenue FROM product_in_note GROUP BY product_id
)
SELECT g.id AS group_id,
  CAST((SELECT count(*) FROM sp WHERE sp.group_id = g.id) AS BIGINT) AS product_count,
  CAST(coalesce((SELECT sum(ps.units) FROM sp JOIN ps ON ps.product_id = sp.product_id WHERE sp.group_id = g.id), 0) AS BIGINT) AS units,
  CAST(coalesce((SELECT sum(ps.revenue) FROM sp JOIN ps ON ps.product_id = sp.product_id WHERE sp.group_id = g.id), 0) AS DECIMAL(31,2)) AS revenue
FROM product_group g
