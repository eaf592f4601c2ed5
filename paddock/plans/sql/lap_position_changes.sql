-- Position after the first and last timed lap, places gained and laps led.
SELECT race_id, driver_id, min(lap) AS first_lap, arg_min(position, lap) AS first_position,
       max(lap) AS last_lap, arg_max(position, lap) AS last_position,
       CAST(arg_min(position, lap) - arg_max(position, lap) AS INTEGER) AS places_gained,
       CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS laps_led
FROM {{_lap_times_state}} l GROUP BY race_id, driver_id
