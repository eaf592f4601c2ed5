-- Rows of each raw entity in the last drop, and rows with a NULL first column.
WITH last AS (SELECT max(file_date) AS d FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))
SELECT 'circuits' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE circuitId IS NULL) AS BIGINT) AS null_key_rows FROM circuits WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'races' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE raceId IS NULL) AS BIGINT) AS null_key_rows FROM races WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'constructors' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE constructorId IS NULL) AS BIGINT) AS null_key_rows FROM constructors WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'drivers' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE driverId IS NULL) AS BIGINT) AS null_key_rows FROM drivers WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'results' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE resultId IS NULL) AS BIGINT) AS null_key_rows FROM results WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'pit_stops' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE raceId IS NULL) AS BIGINT) AS null_key_rows FROM pit_stops WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'lap_times' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE raceId IS NULL) AS BIGINT) AS null_key_rows FROM lap_times WHERE file_date = (SELECT d FROM last)
UNION ALL SELECT 'qualifying' AS entity, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE qualifyId IS NULL) AS BIGINT) AS null_key_rows FROM qualifying WHERE file_date = (SELECT d FROM last)
