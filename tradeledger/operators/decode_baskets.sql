WITH e AS (
  SELECT r.request_seq, CAST(u.pos AS INTEGER) AS item_pos, u.raw
  FROM note_request r, LATERAL (SELECT unnest(r.basket) AS raw, generate_subscripts(r.basket, 1) AS pos) u
), d AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$') THEN TRY_CAST(regexp_extract(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$', 1) AS BIGINT) END AS p,
            CASE WHEN regexp_matches(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$') THEN TRY_CAST(regexp_extract(raw, '^ *\( *([0-9]+) *, *(-?[0-9]+) *\) *$', 2) AS INTEGER) END AS q
  FROM e
)
SELECT request_seq, item_pos, raw,
       CASE WHEN p IS NOT NULL AND q IS NOT NULL THEN p END AS product_id,
       CASE WHEN p IS NOT NULL AND q IS NOT NULL THEN q END AS quantity,
       coalesce(p IS NOT NULL AND q IS NOT NULL, false) AS valid
FROM d
