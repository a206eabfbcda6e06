WITH e AS (SELECT unnest(basket) AS raw FROM note_request WHERE basket IS NOT NULL),
d AS (SELECT TRY_CAST(regexp_extract(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$', 1) AS BIGINT) AS p,
             TRY_CAST(regexp_extract(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$', 2) AS INTEGER) AS q
      FROM e WHERE regexp_matches(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$')),
req AS (SELECT p AS product_id, sum(q) AS requested FROM d WHERE p IS NOT NULL AND q > 0 GROUP BY p)
SELECT r.product_id, CAST(r.requested AS BIGINT) AS requested, pr.count AS stock,
       CAST(r.requested - coalesce(pr.count, 0) AS BIGINT) AS shortfall
FROM req r JOIN product pr ON pr.id = r.product_id WHERE r.requested > coalesce(pr.count, 0)
