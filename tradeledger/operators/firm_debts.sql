-- As of 2024-07-01. Ages follow the calendar rule with a borrowed month.
WITH nt AS (
  SELECT n.id AS note_id, n.firm_id, n.order_date, n.payment_date,
         (SELECT sum(l.count * l.price) FROM product_in_note l WHERE l.note_id = n.id) AS amount
  FROM delivery_note n
), aged AS (
  SELECT *, CASE WHEN order_date > DATE '2024-07-01' THEN -1 ELSE 1 END AS sgn,
         CASE WHEN order_date > DATE '2024-07-01' THEN order_date ELSE DATE '2024-07-01' END AS a,
         CASE WHEN order_date > DATE '2024-07-01' THEN DATE '2024-07-01' ELSE order_date END AS b
  FROM nt
), parts AS (
  SELECT *, CASE WHEN day(a) < day(b) THEN 1 ELSE 0 END AS brw FROM aged
), ages AS (
  SELECT *, (year(a) - year(b)) * 12 + month(a) - month(b) - brw AS tm,
         day(a) - day(b) + brw * day(last_day(b)) AS dd FROM parts
), rows AS (
  SELECT note_id, firm_id, order_date, payment_date, amount,
         struct_pack(age := CASE WHEN order_date IS NULL THEN NULL ELSE
  struct_pack(
    years := CAST(trunc(sgn * tm / 12) AS INTEGER),
    months := CAST(sgn * tm - 12 * trunc(sgn * tm / 12) AS INTEGER),
    days := CAST(sgn * dd AS INTEGER)) END, note_id := note_id,
                     payment := CAST(amount AS DECIMAL(31,2))) AS debt_row
  FROM ages
), per_firm AS (
  SELECT firm_id,
    arg_min(debt_row, struct_pack(a := order_date IS NOT NULL, b := order_date, c := note_id)) AS max_period_debt,
    arg_min(debt_row, struct_pack(a := amount IS NOT NULL, b := -amount, c := note_id)) AS max_payment_debt,
    bool_or(payment_date IS NULL) AS has_unpaid,
    CAST(sum(amount) FILTER (WHERE payment_date IS NULL) AS DECIMAL(31,2)) AS debt,
    string_agg(CAST(note_id AS VARCHAR), ', ' ORDER BY CAST(note_id AS VARCHAR))
      FILTER (WHERE payment_date IS NULL) AS notes
  FROM rows GROUP BY firm_id
)
SELECT f.id, f.name, p.debt, p.notes, p.max_period_debt, p.max_payment_debt
FROM firm f LEFT JOIN per_firm p ON p.firm_id = f.id
WHERE p.firm_id IS NULL OR p.has_unpaid
