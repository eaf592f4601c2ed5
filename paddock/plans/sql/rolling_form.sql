-- Mean points over each driver's last five results, at every result.
WITH r AS {{_results_state}}, ra AS {{_races_last}}
SELECT r.race_id, r.driver_id,
       avg(CAST(r.points AS DOUBLE)) OVER (
         PARTITION BY r.driver_id ORDER BY ra.race_day, r.race_id
         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form
FROM r JOIN ra ON r.race_id = ra.race_id WHERE r.driver_id IS NOT NULL
