-- Pit stops after all drops: conflicting keys of a drop are held back; latest drop wins.
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS rn
  FROM (
    SELECT *, count(*) OVER (PARTITION BY raceId, driverId, stop, file_date) AS v
    FROM (SELECT DISTINCT * FROM pit_stops)
  ) WHERE v = 1
) WHERE rn = 1
