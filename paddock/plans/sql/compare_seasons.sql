-- 2018 and 2020 driver standings side by side on driver name (full join).
WITH ds AS {{driver_standings}},
a AS (SELECT driver_name AS driver_name_a, team AS team_a, total_points AS total_points_a, wins AS wins_a, rank AS rank_a FROM ds WHERE race_year = 2018),
b AS (SELECT driver_name AS driver_name_b, team AS team_b, total_points AS total_points_b, wins AS wins_b, rank AS rank_b FROM ds WHERE race_year = 2020)
SELECT * FROM a FULL JOIN b ON a.driver_name_a = b.driver_name_b
