SELECT n.firm_id, l.product_id, count(*) AS lines, CAST(sum(l.count) AS BIGINT) AS units,
       CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS revenue
FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id GROUP BY 1, 2
