-- Best qualifying time per entry and its gap to the race's fastest.
WITH q AS (
  SELECT qualify_id, race_id, driver_id,
         least(
           CASE WHEN regexp_full_match(q1, '(\d+):(\d{2})\.(\d{3})') THEN CAST(regexp_extract(q1, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q1, ':(\d{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q1, '\.(\d{3})$', 1) AS BIGINT) END,
           CASE WHEN regexp_full_match(q2, '(\d+):(\d{2})\.(\d{3})') THEN CAST(regexp_extract(q2, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q2, ':(\d{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q2, '\.(\d{3})$', 1) AS BIGINT) END,
           CASE WHEN regexp_full_match(q3, '(\d+):(\d{2})\.(\d{3})') THEN CAST(regexp_extract(q3, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q3, ':(\d{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q3, '\.(\d{3})$', 1) AS BIGINT) END
         ) AS best_ms
  FROM {{_qualifying_state}} x),
pole AS (SELECT race_id, min(best_ms) AS pole_ms FROM q GROUP BY race_id)
SELECT q.qualify_id, q.race_id, q.driver_id, CAST(q.best_ms AS INTEGER) AS best_ms,
       CAST(p.pole_ms AS INTEGER) AS pole_ms, CAST(q.best_ms - p.pole_ms AS INTEGER) AS gap_ms
FROM q LEFT JOIN pole p ON q.race_id = p.race_id
