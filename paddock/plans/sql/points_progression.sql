-- Cumulative season points per driver, race by race (race date, then race id).
WITH r AS {{_results_state}}, ra AS {{_races_last}}
SELECT r.race_id, r.driver_id, ra.race_year,
       sum(coalesce(CAST(r.points AS DOUBLE), 0.0)) OVER (
         PARTITION BY r.driver_id, ra.race_year ORDER BY ra.race_day, r.race_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM r JOIN ra ON r.race_id = ra.race_id WHERE r.driver_id IS NOT NULL
