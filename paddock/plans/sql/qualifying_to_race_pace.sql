-- Median race lap of each driver against the least qualifying time.
WITH t AS (SELECT race_id, driver_id, unnest([q1, q2, q3]) AS q FROM {{_qualifying_state}}),
b AS (SELECT race_id, driver_id,
             min(CAST(split_part(q, ':', 1) AS INT) * 60000
                 + CAST(round(CAST(split_part(q, ':', 2) AS DOUBLE) * 1000) AS INT)) AS qualifying_ms
      FROM t WHERE regexp_full_match(q, '\d+:\d{2}\.\d{3}') GROUP BY ALL),
l AS (SELECT race_id, driver_id, count(*) AS laps, median(milliseconds) AS race_pace_ms
      FROM {{_lap_times_state}} WHERE milliseconds IS NOT NULL GROUP BY ALL)
SELECT race_id, driver_id, qualifying_ms, laps, race_pace_ms,
       race_pace_ms / nullif(qualifying_ms, 0) AS pace_ratio
FROM b JOIN l USING (race_id, driver_id)
