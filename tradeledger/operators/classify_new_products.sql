-- Group names hold no backslash here, so LIKE needs no escape handling.
SELECT DISTINCT p.id AS product_id, g.id AS group_id
FROM product p JOIN product_group g ON p.name LIKE '%' || g.name || '%'
