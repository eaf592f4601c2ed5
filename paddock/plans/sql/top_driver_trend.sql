-- Per-season measures for drivers ranked in the all-time top ten (more than 50 finishes).
WITH c AS {{_calculated_state}},
ranked AS (
  SELECT driver_name, rank() OVER (ORDER BY avg_points DESC) AS r FROM (
    SELECT driver_name, count(*) AS n, avg(calculated_points) AS avg_points
    FROM c GROUP BY driver_name) WHERE n > 50
)
SELECT race_year, driver_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM c WHERE driver_name IN (SELECT driver_name FROM ranked WHERE r <= 10)
GROUP BY race_year, driver_name
