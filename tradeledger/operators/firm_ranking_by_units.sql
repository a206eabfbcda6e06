WITH fp AS (
  SELECT n.firm_id, l.product_id, count(*) AS lines, sum(l.count) AS units, sum(l.count * l.price) AS revenue
  FROM product_in_note l JOIN delivery_note n ON n.id = l.note_id GROUP BY n.firm_id, l.product_id
), head AS (
  SELECT f.id, f.name,
         CAST(coalesce((SELECT count(*) FROM delivery_note n WHERE n.firm_id = f.id), 0) AS BIGINT) AS total_notes,
         CAST(coalesce((SELECT sum(revenue) FROM fp WHERE fp.firm_id = f.id), 0) AS DECIMAL(31,2)) AS total_bought
  FROM firm f
), known AS (
  SELECT fp.firm_id, fp.product_id, p.name AS pname, fp.units, fp.revenue, 0 AS np
  FROM fp JOIN product p ON p.id = fp.product_id
), noprod_firms AS (
  SELECT firm_id FROM fp WHERE product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)
  UNION SELECT n.firm_id FROM delivery_note n WHERE NOT EXISTS (SELECT 1 FROM product_in_note l WHERE l.note_id = n.id)
  UNION SELECT f.id FROM firm f WHERE NOT EXISTS (SELECT 1 FROM delivery_note n WHERE n.firm_id = f.id)
), noprod AS (
  SELECT x.firm_id, NULL::BIGINT AS product_id, NULL::VARCHAR AS pname,
         coalesce((SELECT sum(units) FROM fp WHERE fp.firm_id = x.firm_id
                   AND fp.product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)), 0) AS units,
         coalesce((SELECT sum(revenue) FROM fp WHERE fp.firm_id = x.firm_id
                   AND fp.product_id NOT IN (SELECT id FROM product WHERE id IS NOT NULL)), 0) AS revenue,
         1 AS np
  FROM noprod_firms x
), cand AS (SELECT * FROM known UNION ALL SELECT * FROM noprod),
pop AS (
  SELECT firm_id, pname FROM (SELECT firm_id, pname, row_number() OVER
    (PARTITION BY firm_id ORDER BY units DESC, np, product_id) AS rn FROM cand) WHERE rn = 1
), rev AS (
  SELECT firm_id, pname FROM (SELECT firm_id, pname, row_number() OVER
    (PARTITION BY firm_id ORDER BY revenue DESC, np, product_id) AS rn FROM cand) WHERE rn = 1
)
SELECT h.id, h.name, h.total_notes, h.total_bought,
       pop.pname AS most_popular_product, rev.pname AS top_revenue_product
FROM head h LEFT JOIN pop ON pop.firm_id = h.id LEFT JOIN rev ON rev.firm_id = h.id
WHERE h.total_bought >= 0
