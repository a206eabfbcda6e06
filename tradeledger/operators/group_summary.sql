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
), rd AS (
  SELECT descendant_id AS id, arg_max(ancestor_id, distance) AS root_id, max(distance) AS depth
  FROM closure GROUP BY descendant_id
)
SELECT g.id, g.name AS group_name, pg.name AS parent_group_name, rd.root_id,
       CAST((SELECT count(*) FROM sp WHERE sp.group_id = g.id) AS BIGINT) AS product_count,
       CAST(rd.depth AS INTEGER) AS depth
FROM product_group g LEFT JOIN product_group pg ON pg.id = g.parent_group_id JOIN rd ON rd.id = g.id
