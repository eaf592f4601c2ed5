-- Counts of loading the last drop after the earlier ones: rows read, stored and held back.
WITH last AS (SELECT max(file_date) AS d FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))
SELECT 'circuits' AS entity, CAST((SELECT count(*) FROM circuits WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_circuits_last}} s0) AS BIGINT) AS rows_stored, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'races' AS entity, CAST((SELECT count(*) FROM races WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_races_last}} s1) AS BIGINT) AS rows_stored, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'constructors' AS entity, CAST((SELECT count(*) FROM constructors WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_constructors_last}} s2) AS BIGINT) AS rows_stored, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'drivers' AS entity, CAST((SELECT count(*) FROM drivers WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_drivers_last}} s3) AS BIGINT) AS rows_stored, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'results' AS entity, CAST((SELECT count(*) FROM results WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_results_state}} s4) AS BIGINT) AS rows_stored, CAST(0 AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'pit_stops' AS entity, CAST((SELECT count(*) FROM pit_stops WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_pit_stops_state}} s5) AS BIGINT) AS rows_stored, CAST((SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY raceId, driverId, stop) AS v FROM (SELECT DISTINCT * FROM pit_stops WHERE file_date = (SELECT d FROM last))) WHERE v > 1) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'lap_times' AS entity, CAST((SELECT count(*) FROM lap_times WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_lap_times_state}} s6) AS BIGINT) AS rows_stored, CAST((SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY raceId, driverId, lap) AS v FROM (SELECT DISTINCT * FROM lap_times WHERE file_date = (SELECT d FROM last))) WHERE v > 1) AS BIGINT) AS rows_quarantined
UNION ALL SELECT 'qualifying' AS entity, CAST((SELECT count(*) FROM qualifying WHERE file_date = (SELECT d FROM last)) AS BIGINT) AS rows_read, CAST((SELECT count(*) FROM {{_qualifying_state}} s7) AS BIGINT) AS rows_stored, CAST((SELECT count(*) FROM (SELECT *, count(*) OVER (PARTITION BY qualifyId) AS v FROM (SELECT DISTINCT * FROM qualifying WHERE file_date = (SELECT d FROM last))) WHERE v > 1) AS BIGINT) AS rows_quarantined
