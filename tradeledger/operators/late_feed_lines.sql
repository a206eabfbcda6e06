-- Allowed delay: one hour.
WITH f AS (SELECT DISTINCT line_seq, entered_at FROM note_line_feed),
h AS (SELECT *, max(entered_at) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM f)
SELECT line_seq, entered_at,
       CAST(floor((epoch_us(high) - epoch_us(entered_at)) / 1000000) AS BIGINT) AS lateness
FROM h WHERE epoch_us(high) - epoch_us(entered_at) > 3600000000
