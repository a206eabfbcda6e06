WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.manager_id, n.order_date, n.payment_date,
         count(l.note_id) AS line_count, coalesce(sum(l.count), 0) AS units,
         CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY n.id, n.firm_id, n.manager_id, n.order_date, n.payment_date
)
SELECT f.id, CAST(year(nt.order_date) AS INTEGER) AS year, f.name, count(*) AS notes,
       CAST(sum(nt.units) AS BIGINT) AS units, CAST(coalesce(sum(nt.amount), 0) AS DECIMAL(31,2)) AS bought
FROM nt JOIN firm f ON f.id = nt.firm_id WHERE nt.order_date IS NOT NULL GROUP BY f.id, 2, f.name
