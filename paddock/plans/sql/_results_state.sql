-- Results after upserting every drop in order: per drop, exact repeats once
-- and the lowest resultId per (raceId, driverId); across drops, the latest wins.
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position,
       positionText AS position_text, positionOrder AS position_order, points,
       laps, time, milliseconds, fastestLap AS fastest_lap, rank,
       fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
       file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC) AS rn2
  FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) AS rn
    FROM (SELECT DISTINCT * FROM results)
  ) WHERE rn = 1
) WHERE rn2 = 1
