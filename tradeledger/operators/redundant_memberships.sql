WITH RECURSIVE links AS (
  SELECT c.id AS child, c.parent_group_id AS parent FROM product_group c
  WHERE c.parent_group_id IN (SELECT id FROM product_group WHERE id IS NOT NULL)
), closure(ancestor_id, descendant_id, distance) AS (
  SELECT id, id, 0 FROM product_group
  UNION ALL
  SELECT l.parent, c.descendant_id, c.distance + 1 FROM closure c JOIN links l ON l.child = c.ancestor_id
), m AS (
  SELECT DISTINCT product_id, group_id FROM product_product_group
  WHERE group_id IN (SELECT id FROM product_group)
)
SELECT a.product_id, a.group_id, count(DISTINCT d.group_id) AS implied_by
FROM m a JOIN closure c ON c.ancestor_id = a.group_id AND c.distance > 0
JOIN m d ON d.group_id = c.descendant_id AND d.product_id = a.product_id
GROUP BY a.product_id, a.group_id
