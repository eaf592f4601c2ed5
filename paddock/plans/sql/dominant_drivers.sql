-- All-time driver ranking by average top-ten score, more than 50 top-ten finishes.
SELECT driver_name, total_races, total_points, avg_points,
       CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
FROM (
  SELECT driver_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points,
         avg(calculated_points) AS avg_points
  FROM {{_calculated_state}} c GROUP BY driver_name
) WHERE total_races > 50
