-- Laps timed, best, mean and total lap time per race and driver.
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps_timed,
       CAST(count(milliseconds) AS BIGINT) AS laps_with_ms, CAST(min(milliseconds) AS INTEGER) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM {{_lap_times_state}} l GROUP BY race_id, driver_id
