-- Places gained from grid to finish per driver and season.
WITH r AS {{_results_state}}, ra AS {{_races_last}}
SELECT ra.race_year, r.driver_id, CAST(count(*) AS BIGINT) AS races,
       avg(r.grid - r.position) AS mean_gain, CAST(max(r.grid - r.position) AS INTEGER) AS best_gain
FROM r JOIN ra ON r.race_id = ra.race_id
WHERE r.driver_id IS NOT NULL AND r.grid > 0 AND r.position IS NOT NULL
GROUP BY ra.race_year, r.driver_id
