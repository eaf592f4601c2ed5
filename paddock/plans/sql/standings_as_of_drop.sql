-- Driver standings after the drops up to the one before the last.
WITH cut AS (SELECT max(file_date) AS d FROM results WHERE file_date < (SELECT max(file_date) FROM results)),
res AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         grid, position, points, fastestLap AS fastest_lap, time, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) AS rn
        FROM (SELECT DISTINCT * FROM results WHERE file_date <= (SELECT d FROM cut))) WHERE rn = 1),
drops AS (SELECT DISTINCT file_date AS as_of FROM res),
eff_races AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM races) x ON x.file_date <= d.as_of GROUP BY d.as_of),
eff_circuits AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM circuits) x ON x.file_date <= d.as_of GROUP BY d.as_of),
eff_drivers AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM drivers) x ON x.file_date <= d.as_of GROUP BY d.as_of),
eff_teams AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM constructors) x ON x.file_date <= d.as_of GROUP BY d.as_of),
rc AS (SELECT e.as_of, r.* FROM eff_races e JOIN (SELECT DISTINCT * FROM races) r ON r.file_date = e.f),
ci AS (SELECT e.as_of, c.* FROM eff_circuits e JOIN (SELECT DISTINCT * FROM circuits) c ON c.file_date = e.f),
dr AS (SELECT e.as_of, d.* FROM eff_drivers e JOIN (SELECT DISTINCT * FROM drivers) d ON d.file_date = e.f),
co AS (SELECT e.as_of, k.* FROM eff_teams e JOIN (SELECT DISTINCT * FROM constructors) k ON k.file_date = e.f),
wide AS (
  SELECT res.race_id, res.driver_id, rc.year AS race_year,
         dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.nationality AS driver_nationality, co.name AS team, res.points, res.position, res.file_date
  FROM res
  JOIN rc ON rc.raceId = res.race_id AND rc.as_of = res.file_date
  JOIN ci ON ci.circuitId = rc.circuitId AND ci.as_of = res.file_date
  JOIN dr ON dr.driverId = res.driver_id AND dr.as_of = res.file_date
  JOIN co ON co.constructorId = res.constructor_id AND co.as_of = res.file_date),
rr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS rn FROM wide) WHERE rn = 1)
SELECT race_year, driver_name, driver_nationality, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, driver_nationality, team, sum(CAST(points AS DOUBLE)) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM rr GROUP BY race_year, driver_name, driver_nationality, team)
