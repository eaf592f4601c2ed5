-- Qualifying after all drops: conflicting ids of a drop are held back; latest drop wins.
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, position, q1, q2, q3, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) AS rn
  FROM (
    SELECT *, count(*) OVER (PARTITION BY qualifyId, file_date) AS v
    FROM (SELECT DISTINCT * FROM qualifying)
  ) WHERE v = 1
) WHERE rn = 1
