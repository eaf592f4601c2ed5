-- Dirt per entity and drop.
WITH rid AS (SELECT DISTINCT raceId FROM races), did AS (SELECT DISTINCT driverId FROM drivers), cid AS (SELECT DISTINCT circuitId FROM circuits),
p AS (
  SELECT 'circuits' AS entity, file_date, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS nk, 0 AS orphan FROM circuits GROUP BY file_date
  UNION ALL SELECT 'races', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL), count(*) FILTER (WHERE circuitId IS NULL OR circuitId NOT IN (SELECT circuitId FROM cid WHERE circuitId IS NOT NULL)) FROM races GROUP BY file_date
  UNION ALL SELECT 'constructors', file_date, count(*), count(*) FILTER (WHERE constructorId IS NULL), 0 FROM constructors GROUP BY file_date
  UNION ALL SELECT 'drivers', file_date, count(*), count(*) FILTER (WHERE driverId IS NULL), 0 FROM drivers GROUP BY file_date
  UNION ALL SELECT 'results', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL),
     count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM rid WHERE raceId IS NOT NULL) OR (driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM did WHERE driverId IS NOT NULL))) FROM results GROUP BY file_date
  UNION ALL SELECT 'pit_stops', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL),
     count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM rid WHERE raceId IS NOT NULL) OR (driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM did WHERE driverId IS NOT NULL))) FROM pit_stops GROUP BY file_date
  UNION ALL SELECT 'lap_times', file_date, count(*), count(*) FILTER (WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL),
     count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM rid WHERE raceId IS NOT NULL) OR (driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM did WHERE driverId IS NOT NULL))) FROM lap_times GROUP BY file_date
  UNION ALL SELECT 'qualifying', file_date, count(*), count(*) FILTER (WHERE qualifyId IS NULL),
     count(*) FILTER (WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM rid WHERE raceId IS NOT NULL) OR (driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM did WHERE driverId IS NOT NULL))) FROM qualifying GROUP BY file_date
),
d AS (
  SELECT 'circuits' AS entity, file_date, count(*) AS n FROM (SELECT DISTINCT * FROM circuits) GROUP BY file_date
  UNION ALL SELECT 'races', file_date, count(*) FROM (SELECT DISTINCT * FROM races) GROUP BY file_date
  UNION ALL SELECT 'constructors', file_date, count(*) FROM (SELECT DISTINCT * FROM constructors) GROUP BY file_date
  UNION ALL SELECT 'drivers', file_date, count(*) FROM (SELECT DISTINCT * FROM drivers) GROUP BY file_date
  UNION ALL SELECT 'results', file_date, count(*) FROM (SELECT DISTINCT * FROM results) GROUP BY file_date
  UNION ALL SELECT 'pit_stops', file_date, count(*) FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY file_date
  UNION ALL SELECT 'lap_times', file_date, count(*) FROM (SELECT DISTINCT * FROM lap_times) GROUP BY file_date
  UNION ALL SELECT 'qualifying', file_date, count(*) FROM (SELECT DISTINCT * FROM qualifying) GROUP BY file_date
),
k AS (
  SELECT 'circuits' AS entity, file_date, count(*) AS n FROM (SELECT circuitId, file_date FROM (SELECT DISTINCT * FROM circuits) WHERE circuitId IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'races', file_date, count(*) FROM (SELECT raceId, file_date FROM (SELECT DISTINCT * FROM races) WHERE raceId IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'constructors', file_date, count(*) FROM (SELECT constructorId, file_date FROM (SELECT DISTINCT * FROM constructors) WHERE constructorId IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'drivers', file_date, count(*) FROM (SELECT driverId, file_date FROM (SELECT DISTINCT * FROM drivers) WHERE driverId IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'results', file_date, count(*) FROM (SELECT raceId, driverId, file_date FROM (SELECT DISTINCT * FROM results) WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'pit_stops', file_date, count(*) FROM (SELECT raceId, driverId, stop, file_date FROM (SELECT DISTINCT * FROM pit_stops) WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'lap_times', file_date, count(*) FROM (SELECT raceId, driverId, lap, file_date FROM (SELECT DISTINCT * FROM lap_times) WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
  UNION ALL SELECT 'qualifying', file_date, count(*) FROM (SELECT qualifyId, file_date FROM (SELECT DISTINCT * FROM qualifying) WHERE qualifyId IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY file_date
)
SELECT p.entity, p.file_date, CAST(p.rows AS BIGINT) AS rows, CAST(p.rows - d.n AS BIGINT) AS repeat_rows,
       CAST(p.nk AS BIGINT) AS null_key_rows, CAST(coalesce(k.n, 0) AS BIGINT) AS conflicting_keys,
       CAST(p.orphan AS BIGINT) AS orphan_rows
FROM p JOIN d USING (entity, file_date) LEFT JOIN k USING (entity, file_date)
