-- Drivers with two or more teams in a season, with the teams.
WITH r AS (SELECT x.*, ra.race_year FROM {{_results_state}} x JOIN {{_races_last}} ra ON x.race_id = ra.race_id
           WHERE x.driver_id IS NOT NULL)
SELECT race_year, driver_id, list_sort(list(DISTINCT constructor_id) FILTER (WHERE constructor_id IS NOT NULL)) AS teams,
       CAST(count(*) AS BIGINT) AS races
FROM r GROUP BY race_year, driver_id
HAVING count(DISTINCT constructor_id) >= 2
