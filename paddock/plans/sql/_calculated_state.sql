-- Calculated race results after all drops: per key, the drops' candidates are
-- upserts (top ten) or deletes; the live row was inserted by the first upsert
-- after the last delete and carries the last upsert's values.
WITH res AS {{_results_drop_rows}},
drops AS (SELECT DISTINCT file_date AS as_of FROM res),
eff_races AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM races) x ON x.file_date <= d.as_of GROUP BY d.as_of),
eff_drivers AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM drivers) x ON x.file_date <= d.as_of GROUP BY d.as_of),
eff_teams AS (SELECT d.as_of, max(x.file_date) AS f FROM drops d JOIN (SELECT DISTINCT file_date FROM constructors) x ON x.file_date <= d.as_of GROUP BY d.as_of),
rc AS (SELECT e.as_of, r.* FROM eff_races e JOIN (SELECT DISTINCT * FROM races) r ON r.file_date = e.f),
dr AS (SELECT e.as_of, d.* FROM eff_drivers e JOIN (SELECT DISTINCT * FROM drivers) d ON d.file_date = e.f),
co AS (SELECT e.as_of, k.* FROM eff_teams e JOIN (SELECT DISTINCT * FROM constructors) k ON k.file_date = e.f),
cand AS (
  SELECT res.driver_id, res.race_id, rc.year AS race_year, co.name AS team_name,
         dr.name.forename || ' ' || dr.name.surname AS driver_name,
         res.position, CAST(trunc(res.points) AS INTEGER) AS points,
         11 - res.position AS calculated_points,
         coalesce(res.position BETWEEN 1 AND 10, false) AS in_top, res.file_date
  FROM res
  JOIN rc ON rc.raceId = res.race_id AND rc.as_of = res.file_date
  JOIN dr ON dr.driverId = res.driver_id AND dr.as_of = res.file_date
  JOIN co ON co.constructorId = res.constructor_id AND co.as_of = res.file_date
),
lived AS (
  SELECT *, sum(CASE WHEN in_top THEN 0 ELSE 1 END) OVER (PARTITION BY driver_id, race_id ORDER BY file_date ROWS UNBOUNDED PRECEDING) AS life
  FROM cand
),
alive AS (
  SELECT * FROM (SELECT *, max(life) OVER (PARTITION BY driver_id, race_id) AS last_life FROM lived)
  WHERE life = last_life AND in_top
)
SELECT driver_id, race_id,
       arg_min(race_year, file_date) AS race_year,
       arg_min(team_name, file_date) AS team_name,
       arg_min(driver_name, file_date) AS driver_name,
       arg_max(position, file_date) AS position,
       arg_max(points, file_date) AS points,
       arg_max(calculated_points, file_date) AS calculated_points,
       count(*) > 1 AS updated
FROM alive GROUP BY driver_id, race_id
