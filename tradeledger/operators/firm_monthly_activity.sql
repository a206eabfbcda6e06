-- Year 2022, as of 2024-07-01: twelve months per firm with a note in 2022.
WITH yn AS (
  SELECT n.id, n.firm_id, month(n.order_date) AS m FROM delivery_note n
  WHERE n.order_date >= DATE '2022-01-01' AND n.order_date < DATE '2023-01-01'
), nl AS (
  SELECT yn.id, yn.firm_id, yn.m, sum(l.count) AS units, sum(l.count * l.price) AS amount
  FROM yn LEFT JOIN product_in_note l ON l.note_id = yn.id GROUP BY yn.id, yn.firm_id, yn.m
), tot AS (
  SELECT firm_id, count(*) AS notes, coalesce(sum(amount), 0) AS bought, coalesce(sum(units), 0) AS products
  FROM nl GROUP BY firm_id
), mon AS (
  SELECT firm_id, m, count(*) AS notes, coalesce(sum(amount), 0) AS bought FROM nl GROUP BY firm_id, m
)
SELECT f.id, f.name, f.address, f.phone, CAST(t.notes AS BIGINT) AS total_notes,
       CAST(t.bought AS DECIMAL(31,2)) AS total_bought, CAST(t.products AS BIGINT) AS total_products,
       CAST(2022 AS INTEGER) AS year, CAST(s.m AS INTEGER) AS month,
       CAST(coalesce(mon.notes, 0) AS BIGINT) AS notes_in_month,
       CAST(coalesce(mon.bought, 0) AS DECIMAL(31,2)) AS bought_in_month
FROM firm f JOIN tot t ON t.firm_id = f.id
CROSS JOIN (SELECT range AS m FROM range(1, 13)) s
LEFT JOIN mon ON mon.firm_id = f.id AND mon.m = s.m
