-- Slope of lap time over laps within stints, over laps that are neither in nor out laps nor slow.
WITH l AS {{_lap_times_state}}, p AS {{_pit_stops_state}}, slow AS {{slow_race_periods}}, stints AS {{stint_lengths}},
clean AS (
  SELECT l.race_id, l.driver_id, s.stint, l.lap, l.milliseconds AS ms
  FROM l JOIN stints s ON s.race_id = l.race_id AND s.driver_id = l.driver_id AND l.lap BETWEEN s.first_lap AND s.last_lap
  WHERE l.milliseconds IS NOT NULL AND l.lap <> s.first_lap AND l.race_id IN (SELECT race_id FROM p)
    AND NOT EXISTS (SELECT 1 FROM p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap)
    AND NOT EXISTS (SELECT 1 FROM slow WHERE slow.race_id = l.race_id AND l.lap BETWEEN slow.first_lap AND slow.last_lap)),
apart AS (SELECT *, lap - avg(lap) OVER w AS x, ms - avg(ms) OVER w AS y FROM clean
          WINDOW w AS (PARTITION BY race_id, driver_id, stint))
SELECT race_id, count(DISTINCT (driver_id, stint)) AS stints, count(*) AS laps,
       CASE WHEN sum(x * x) > 0 THEN sum(x * y) / sum(x * x) END AS wear_ms_per_lap
FROM apart GROUP BY race_id
