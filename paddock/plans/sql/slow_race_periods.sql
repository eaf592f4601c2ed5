-- Runs of laps whose median time exceeds the race's median lap by more than 15 per cent.
WITH p AS (SELECT race_id, lap, median(milliseconds) AS pace FROM {{_lap_times_state}}
           WHERE milliseconds IS NOT NULL GROUP BY ALL),
u AS (SELECT race_id, median(pace) AS usual FROM p GROUP BY ALL),
s AS (SELECT race_id, lap, pace - usual AS lost FROM p JOIN u USING (race_id) WHERE 100 * pace > 115 * usual),
f AS (SELECT race_id, lap AS first_lap FROM s a
      WHERE NOT EXISTS (SELECT 1 FROM s b WHERE b.race_id = a.race_id AND b.lap = a.lap - 1)),
g AS (SELECT s.race_id, s.lap, s.lost, max(f.first_lap) AS first_lap
      FROM s JOIN f ON f.race_id = s.race_id AND f.first_lap <= s.lap GROUP BY ALL)
SELECT race_id, first_lap, max(lap) AS last_lap, count(*) AS laps, sum(lost) AS lost_ms FROM g GROUP BY ALL
