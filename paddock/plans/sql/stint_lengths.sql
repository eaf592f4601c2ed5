-- Stints between pit stops: a timed lap's stint is one plus the pit laps strictly below it.
WITH l AS {{_lap_times_state}}, p AS (SELECT DISTINCT race_id, driver_id, lap FROM {{_pit_stops_state}} s),
numbered AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
         CAST(1 + (SELECT count(*) FROM p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS INTEGER) AS stint
  FROM l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       CAST(count(*) AS BIGINT) AS laps, avg(milliseconds) AS mean_ms
FROM numbered GROUP BY race_id, driver_id, stint
