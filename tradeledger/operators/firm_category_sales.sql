WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.manager_id, n.order_date, n.payment_date,
         count(l.note_id) AS line_count, coalesce(sum(l.count), 0) AS units,
         CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY n.id, n.firm_id, n.manager_id, n.order_date, n.payment_date
), per_firm AS (SELECT firm_id, count(*) AS notes, sum(amount) AS revenue FROM nt GROUP BY firm_id)
SELECT f.category_id, c.name AS category_name, count(*) AS firms,
       CAST(coalesce(sum(pf.notes), 0) AS BIGINT) AS notes, CAST(coalesce(sum(pf.revenue), 0) AS DECIMAL(31,2)) AS revenue
FROM firm f LEFT JOIN per_firm pf ON pf.firm_id = f.id LEFT JOIN firm_category c ON c.id = f.category_id
GROUP BY f.category_id, c.name
