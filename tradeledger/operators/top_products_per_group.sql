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
  SELECT product_id, sum(count * price) AS revenue FROM product_in_note GROUP BY product_id
), r AS (
  SELECT sp.group_id, sp.product_id, CAST(coalesce(ps.revenue, 0) AS DECIMAL(31,2)) AS revenue,
         row_number() OVER (PARTITION BY sp.group_id ORDER BY coalesce(ps.revenue, 0) DESC, sp.product_id) AS rank
  FROM sp LEFT JOIN ps ON ps.product_id = sp.product_id
)
SELECT group_id, CAST(rank AS INTEGER) AS rank, product_id, revenue FROM r WHERE rank <= 3
