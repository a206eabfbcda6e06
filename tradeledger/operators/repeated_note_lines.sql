SELECT note_id, product_id, count, price, count(*) AS copies
FROM product_in_note GROUP BY note_id, product_id, count, price HAVING count(*) > 1
