SELECT p.id, p.name FROM product p
WHERE NOT EXISTS (SELECT 1 FROM product_product_group m JOIN product_group g ON g.id = m.group_id WHERE m.product_id = p.id)
