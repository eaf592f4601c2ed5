-- Rank-1 drivers and teams per season.
WITH ds AS {{driver_standings}}, cs AS {{constructor_standings}},
seasons AS (SELECT race_year FROM ds UNION SELECT race_year FROM cs),
d AS (SELECT race_year, list_sort(list(driver_name) FILTER (WHERE driver_name IS NOT NULL)) AS driver_champions,
             max(total_points) AS champion_points FROM ds WHERE rank = 1 GROUP BY race_year),
t AS (SELECT race_year, list_sort(list(team) FILTER (WHERE team IS NOT NULL)) AS team_champions
      FROM cs WHERE rank = 1 GROUP BY race_year)
SELECT s.race_year, coalesce(d.driver_champions, []) AS driver_champions,
       coalesce(t.team_champions, []) AS team_champions, d.champion_points
FROM seasons s LEFT JOIN d USING (race_year) LEFT JOIN t USING (race_year)
