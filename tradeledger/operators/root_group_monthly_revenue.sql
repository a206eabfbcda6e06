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
), roots AS (
  SELECT id FROM product_group WHERE id NOT IN (SELECT child FROM links)
), ln AS (
  SELECT l.product_id, CAST(date_trunc('month', n.order_date) AS DATE) AS month, l.count, l.price
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id WHERE n.order_date IS NOT NULL
)
SELECT sp.group_id AS root_id, ln.month, CAST(sum(ln.count) AS BIGINT) AS units,
       CAST(sum(ln.count * ln.price) AS DECIMAL(31,2)) AS revenue
FROM sp JOIN roots ON roots.id = sp.group_id JOIN ln ON ln.product_id = sp.product_id
GROUP BY 1, 2
