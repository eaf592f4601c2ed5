-- Places gained and lost lap on lap, per race and driver.
WITH l AS {{_lap_times_state}},
m AS (SELECT race_id, driver_id, lap,
             lag(position) OVER (PARTITION BY race_id, driver_id ORDER BY lap) - position AS d FROM l)
SELECT race_id, driver_id, CAST(count(*) AS BIGINT) AS laps,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-d) FILTER (WHERE d < 0), 0) AS BIGINT) AS places_lost,
       CAST(count(*) FILTER (WHERE d <> 0) AS BIGINT) AS position_changes
FROM m GROUP BY race_id, driver_id
