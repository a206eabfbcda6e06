SELECT l.product_id, CAST(date_trunc('month', n.order_date) AS DATE) AS month,
       count(DISTINCT l.note_id) AS notes, count(*) AS lines, CAST(sum(l.count) AS BIGINT) AS units,
       CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS revenue
FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id
WHERE n.order_date IS NOT NULL GROUP BY 1, 2
