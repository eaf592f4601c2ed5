-- Lap times after all drops: conflicting keys of a drop are held back; latest drop wins.
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS rn
  FROM (
    SELECT *, count(*) OVER (PARTITION BY raceId, driverId, lap, file_date) AS v
    FROM (SELECT DISTINCT * FROM lap_times)
  ) WHERE v = 1
) WHERE rn = 1
