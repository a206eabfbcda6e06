-- As of 2024-07-01.
WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.manager_id, n.order_date, n.payment_date,
         count(l.note_id) AS line_count, coalesce(sum(l.count), 0) AS units,
         CAST(sum(l.count * l.price) AS DECIMAL(31,2)) AS amount
  FROM delivery_note n LEFT JOIN product_in_note l ON l.note_id = n.id
  GROUP BY n.id, n.firm_id, n.manager_id, n.order_date, n.payment_date
), aged AS (
  SELECT *, CASE WHEN order_date > DATE '2024-07-01' THEN -1 ELSE 1 END AS sgn,
         CASE WHEN order_date > DATE '2024-07-01' THEN order_date ELSE DATE '2024-07-01' END AS a,
         CASE WHEN order_date > DATE '2024-07-01' THEN DATE '2024-07-01' ELSE order_date END AS b
  FROM nt WHERE payment_date IS NULL AND order_date IS NOT NULL
), p AS (SELECT *, CASE WHEN day(a) < day(b) THEN 1 ELSE 0 END AS brw FROM aged),
q AS (SELECT *, (year(a) - year(b)) * 12 + month(a) - month(b) - brw AS tm,
             day(a) - day(b) + brw * day(last_day(b)) AS dd FROM p)
SELECT note_id, firm_id, order_date,
       CAST(sgn * (tm // 12) AS INTEGER) AS age_years, CAST(sgn * (tm % 12) AS INTEGER) AS age_months,
       CAST(sgn * dd AS INTEGER) AS age_days, amount
FROM q
