WITH fp AS (
  SELECT n.firm_id, l.product_id, count(*) AS lines, sum(l.count) AS units, sum(l.count * l.price) AS revenue
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id GROUP BY n.firm_id, l.product_id
), head AS (
  SELECT f.id, f.name,
         CAST(coalesce((SELECT count(*) FROM delivery_note n WHERE n.firm_id = f.id), 0) AS BIGINT) AS total_notes,
         CAST(coalesce((SELECT sum(revenue) FROM fp WHERE fp.firm_id = f.id), 0) AS DECIMAL(31,2)) AS total_bought
  FROM firm f
), known AS (
  SELECT fp.*, p.name AS pname FROM fp JOIN product p ON p.id = fp.product_id
), pop AS (
  SELECT firm_id, pname FROM (SELECT firm_id, pname, row_number() OVER
    (PARTITION BY firm_id ORDER BY lines DESC, product_id) AS rn FROM known) WHERE rn = 1
), rev AS (
  SELECT firm_id, pname FROM (SELECT firm_id, pname, row_number() OVER
    (PARTITION BY firm_id ORDER BY revenue DESC, product_id) AS rn FROM known) WHERE rn = 1
)
SELECT h.id, h.name, h.total_notes, h.total_bought,
       pop.pname AS most_popular_product, rev.pname AS top_revenue_product
FROM head h LEFT JOIN pop ON pop.firm_id = h.id LEFT JOIN rev ON rev.firm_id = h.id
WHERE h.total_bought >= 0
