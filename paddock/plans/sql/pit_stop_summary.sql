-- Pit stop counts and durations per season and team.
WITH s AS {{_pit_stops_state}}, r AS {{_results_state}}, ra AS {{_races_last}}
SELECT ra.race_year, r.constructor_id, CAST(count(*) AS BIGINT) AS stops,
       avg(s.milliseconds) AS mean_ms, CAST(min(s.milliseconds) AS INTEGER) AS fastest_ms,
       CAST(count(DISTINCT s.driver_id) AS BIGINT) AS drivers
FROM s JOIN r ON s.race_id = r.race_id AND s.driver_id = r.driver_id
JOIN ra ON s.race_id = ra.race_id
GROUP BY ra.race_year, r.constructor_id
