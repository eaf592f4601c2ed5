-- Elapsed time after each lap, if all laps so far were timed, and the gap to the least.
WITH l AS (SELECT * FROM {{_lap_times_state}} WHERE lap >= 1),
e AS (SELECT a.race_id, a.driver_id, a.lap,
             CASE WHEN count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS elapsed_ms
      FROM l a JOIN l b ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap <= a.lap
      GROUP BY a.race_id, a.driver_id, a.lap)
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms FROM e
