WITH held AS (SELECT DISTINCT note_id, product_id FROM product_in_note),
totals AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS notes
  FROM held a JOIN held b ON a.note_id = b.note_id AND a.product_id < b.product_id
  GROUP BY ALL HAVING count(*) >= 10
), lifted AS (
  SELECT product_a, product_b, notes, notes / ta.n AS share_a, notes / tb.n AS share_b,
    notes * (SELECT count(DISTINCT note_id) FROM held) / (ta.n * tb.n) AS lift
  FROM pairs JOIN totals ta ON ta.product_id = product_a JOIN totals tb ON tb.product_id = product_b
)
SELECT * FROM lifted WHERE lift > 1
