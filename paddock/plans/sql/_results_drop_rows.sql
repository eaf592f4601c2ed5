-- Rows each drop stores for results: exact repeats once, lowest resultId per key.
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, grid, position, points, fastestLap AS fastest_lap,
       time, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) AS rn
  FROM (SELECT DISTINCT * FROM results)
) WHERE rn = 1
