-- Runs of at least three laps on which two cars were within a second of each other.
WITH e AS (SELECT * FROM {{gap_to_leader_by_lap}} WHERE elapsed_ms IS NOT NULL),
c AS (SELECT a.race_id, a.driver_id, b.driver_id AS rival_id, a.lap, b.elapsed_ms - a.elapsed_ms AS lead
      FROM e a JOIN e b ON a.race_id = b.race_id AND a.lap = b.lap AND a.driver_id < b.driver_id
      WHERE abs(b.elapsed_ms - a.elapsed_ms) <= 1000),
r AS (SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_id, rival_id ORDER BY lap) AS run FROM c),
turns AS (SELECT race_id, driver_id, rival_id, run, count(*) AS swaps
          FROM (SELECT *, lag(sign(lead)) OVER (PARTITION BY race_id, driver_id, rival_id, run ORDER BY lap) AS earlier
                FROM r WHERE lead <> 0)
          WHERE sign(lead) <> earlier GROUP BY ALL)
SELECT race_id, driver_id, rival_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(abs(lead)) AS least_gap_ms, coalesce(any_value(swaps), 0) AS swaps
FROM r LEFT JOIN turns USING (race_id, driver_id, rival_id, run)
GROUP BY race_id, driver_id, rival_id, run HAVING count(*) >= 3
