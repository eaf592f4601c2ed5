-- Results a later drop replaced with different values, with the changed columns.
WITH k AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) AS rn
           FROM (SELECT DISTINCT * FROM results)) WHERE rn = 1),
p AS (
  SELECT raceId, driverId, file_date, lag(file_date) OVER w AS previous_file_date,
    list_filter([
      CASE WHEN constructorId IS DISTINCT FROM lag(constructorId) OVER w THEN 'constructorId' END,
      CASE WHEN driverId IS DISTINCT FROM lag(driverId) OVER w THEN 'driverId' END,
      CASE WHEN fastestLap IS DISTINCT FROM lag(fastestLap) OVER w THEN 'fastestLap' END,
      CASE WHEN fastestLapSpeed IS DISTINCT FROM lag(fastestLapSpeed) OVER w THEN 'fastestLapSpeed' END,
      CASE WHEN fastestLapTime IS DISTINCT FROM lag(fastestLapTime) OVER w THEN 'fastestLapTime' END,
      CASE WHEN grid IS DISTINCT FROM lag(grid) OVER w THEN 'grid' END,
      CASE WHEN laps IS DISTINCT FROM lag(laps) OVER w THEN 'laps' END,
      CASE WHEN milliseconds IS DISTINCT FROM lag(milliseconds) OVER w THEN 'milliseconds' END,
      CASE WHEN number IS DISTINCT FROM lag(number) OVER w THEN 'number' END,
      CASE WHEN points IS DISTINCT FROM lag(points) OVER w THEN 'points' END,
      CASE WHEN position IS DISTINCT FROM lag(position) OVER w THEN 'position' END,
      CASE WHEN positionOrder IS DISTINCT FROM lag(positionOrder) OVER w THEN 'positionOrder' END,
      CASE WHEN positionText IS DISTINCT FROM lag(positionText) OVER w THEN 'positionText' END,
      CASE WHEN raceId IS DISTINCT FROM lag(raceId) OVER w THEN 'raceId' END,
      CASE WHEN rank IS DISTINCT FROM lag(rank) OVER w THEN 'rank' END,
      CASE WHEN resultId IS DISTINCT FROM lag(resultId) OVER w THEN 'resultId' END,
      CASE WHEN statusId IS DISTINCT FROM lag(statusId) OVER w THEN 'statusId' END,
      CASE WHEN time IS DISTINCT FROM lag(time) OVER w THEN 'time' END
    ], lambda x: x IS NOT NULL) AS changed_columns
  FROM k WINDOW w AS (PARTITION BY raceId, driverId ORDER BY file_date))
SELECT raceId AS race_id, driverId AS driver_id, file_date, previous_file_date, changed_columns
FROM p WHERE previous_file_date IS NOT NULL AND len(changed_columns) > 0
