WITH RECURSIVE links AS (
  SELECT c.id AS child, c.parent_group_id AS parent FROM product_group c
  WHERE c.parent_group_id IN (SELECT id FROM product_group WHERE id IS NOT NULL)
), closure(ancestor_id, descendant_id, distance) AS (
  SELECT id, id, 0 FROM product_group
  UNION ALL
  SELECT l.parent, c.descendant_id, c.distance + 1 FROM closure c JOIN links l ON l.child = c.ancestor_id
)
SELECT ancestor_id, descendant_id, CAST(distance AS INTEGER) AS distance FROM closure
