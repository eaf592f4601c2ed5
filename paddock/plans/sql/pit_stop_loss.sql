-- Time lost per pit stop against the clean laps around it, by season and team.
WITH l AS {{_lap_times_state}}, p AS (SELECT DISTINCT race_id, driver_id, lap FROM {{_pit_stops_state}}),
r AS {{_results_state}}, ra AS {{_races_last}},
clean AS (SELECT * FROM l WHERE milliseconds IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND l.lap IN (p.lap, p.lap + 1))),
m AS (
  SELECT p.race_id, p.driver_id, a.milliseconds + b.milliseconds - 2 * (
    SELECT avg(c.milliseconds) FROM clean c
    WHERE c.race_id = p.race_id AND c.driver_id = p.driver_id AND c.lap BETWEEN p.lap - 3 AND p.lap + 4) AS loss
  FROM p LEFT JOIN l a ON a.race_id = p.race_id AND a.driver_id = p.driver_id AND a.lap = p.lap
  LEFT JOIN l b ON b.race_id = p.race_id AND b.driver_id = p.driver_id AND b.lap = p.lap + 1)
SELECT ra.race_year, r.constructor_id, count(*) AS pit_laps, count(loss) AS measured,
       avg(loss) AS mean_loss_ms, median(loss) AS median_loss_ms
FROM m JOIN r USING (race_id, driver_id) JOIN ra USING (race_id)
WHERE r.constructor_id IS NOT NULL AND ra.race_year IS NOT NULL
GROUP BY ALL
