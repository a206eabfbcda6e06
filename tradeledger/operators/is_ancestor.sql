WITH RECURSIVE above(child_id, parent_id) AS (
    SELECT g.id, p.id
    FROM product_group g JOIN product_group p ON g.parent_group_id = p.id
    UNION
    SELECT a.child_id, p.id
    FROM above a
    JOIN product_group g ON g.id = a.parent_id
    JOIN product_group p ON g.parent_group_id = p.id
),
pairs AS (
    SELECT DISTINCT a.group_id AS child_id, b.group_id AS parent_id
    FROM product_product_group a
    JOIN product_product_group b ON a.product_id = b.product_id AND a.group_id <> b.group_id
)
SELECT pairs.child_id, pairs.parent_id, above.child_id IS NOT NULL AS is_ancestor
FROM pairs LEFT JOIN above USING (child_id, parent_id)
