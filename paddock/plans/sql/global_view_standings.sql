-- 2018 driver standings read through a view.
SELECT race_year, driver_name, team, total_points, wins, rank FROM {{driver_standings}} ds WHERE race_year = 2018
