-- One line per race: winner, pole sitter, fastest-lap driver, starters, finishers.
WITH r AS {{_results_state}}, ra AS {{_races_last}}
SELECT r.race_id, any_value(ra.race_year) AS race_year, any_value(ra.name) AS race_name,
       CAST(count(*) AS BIGINT) AS starters, CAST(count(r.position) AS BIGINT) AS finishers,
       min(r.driver_id) FILTER (WHERE r.position = 1) AS winner_id,
       min(r.driver_id) FILTER (WHERE r.grid = 1) AS pole_id,
       min(r.driver_id) FILTER (WHERE r.rank = 1) AS fastest_lap_id
FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY r.race_id
