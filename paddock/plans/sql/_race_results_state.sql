-- Presentation race results after all drops: each drop's results widened with
-- the dimensions loaded at that drop; per (race, driver) the latest drop that
-- widened wins.
WITH res AS {{_results_drop_rows}},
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
  SELECT res.race_id, res.driver_id, rc.year AS race_year, rc.name AS race_name,
         try_strptime(CAST(rc.date AS VARCHAR) || ' ' || rc.time, '%Y-%m-%d %H:%M:%S') AS race_date,
         ci.location AS circuit_location,
         dr.name.forename || ' ' || dr.name.surname AS driver_name,
         dr.number AS driver_number, dr.nationality AS driver_nationality,
         co.name AS team, res.grid, res.fastest_lap, res.time AS race_time,
         res.points, res.position, res.file_date
  FROM res
  JOIN rc ON rc.raceId = res.race_id AND rc.as_of = res.file_date
  JOIN ci ON ci.circuitId = rc.circuitId AND ci.as_of = res.file_date
  JOIN dr ON dr.driverId = res.driver_id AND dr.as_of = res.file_date
  JOIN co ON co.constructorId = res.constructor_id AND co.as_of = res.file_date
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) AS rn
  FROM wide
) WHERE rn = 1
