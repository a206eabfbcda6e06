WITH RECURSIVE links AS (
  SELECT w.id AS child, w.boss_id AS parent FROM worker w
  WHERE w.boss_id IN (SELECT id FROM worker WHERE id IS NOT NULL)
), up(worker_id, boss_id, distance) AS (
  SELECT child, parent, 1 FROM links
  UNION ALL
  SELECT u.worker_id, l.parent, u.distance + 1 FROM up u JOIN links l ON l.child = u.boss_id
)
SELECT worker_id, boss_id, CAST(distance AS INTEGER) AS distance FROM up
