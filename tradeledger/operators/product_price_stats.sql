SELECT p.id AS product_id, count(*) AS lines, min(l.price) AS min_price, max(l.price) AS max_price,
       avg(CAST(l.price AS DOUBLE)) AS avg_price, p.price AS list_price,
       CAST(count(*) FILTER (WHERE l.price < p.price) AS BIGINT) AS below_list
FROM product_in_note l JOIN product p ON p.id = l.product_id GROUP BY p.id, p.price
