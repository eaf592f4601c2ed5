-- Race results of 2020, stored as a new table.
SELECT race_id, driver_id, race_year, race_name, driver_name, team, points, position
FROM {{_race_results_state}} rr WHERE race_year = 2020
