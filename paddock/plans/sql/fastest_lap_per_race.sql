-- Every lap that set its race's least lap time.
WITH l AS {{_lap_times_state}},
best AS (SELECT race_id, min(milliseconds) AS ms FROM l GROUP BY race_id)
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds
FROM l JOIN best b ON l.race_id = b.race_id AND l.milliseconds = b.ms
