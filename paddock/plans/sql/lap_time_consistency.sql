-- Lap-time spread and share of laps within 107% of the best lap, per race and driver.
WITH l AS (SELECT * FROM {{_lap_times_state}} x WHERE milliseconds IS NOT NULL),
b AS (SELECT race_id, driver_id, min(milliseconds) AS best FROM l GROUP BY race_id, driver_id)
SELECT l.race_id, l.driver_id, CAST(count(*) AS BIGINT) AS laps_with_ms,
       stddev_samp(l.milliseconds) AS stddev_ms,
       count(*) FILTER (WHERE CAST(l.milliseconds AS BIGINT) * 100 <= CAST(b.best AS BIGINT) * 107) / count(*) AS share_near_best
FROM l JOIN b ON l.race_id = b.race_id AND l.driver_id = b.driver_id
GROUP BY l.race_id, l.driver_id
