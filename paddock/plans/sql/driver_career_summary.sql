-- Career totals per driver.
WITH r AS {{_results_state}}, ra AS {{_races_last}}, q AS {{_qualifying_state}},
poles AS (SELECT driver_id, count(*) AS poles FROM q WHERE position = 1 GROUP BY driver_id)
SELECT r.driver_id, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS BIGINT) AS podiums,
       sum(CAST(r.points AS DOUBLE)) AS points,
       CAST(coalesce(any_value(p.poles), 0) AS BIGINT) AS poles,
       min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
FROM r JOIN ra ON r.race_id = ra.race_id LEFT JOIN poles p ON p.driver_id = r.driver_id
WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id
