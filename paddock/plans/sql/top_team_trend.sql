-- Per-season measures for teams ranked in the all-time top five (more than 100 finishes).
WITH c AS {{_calculated_state}},
ranked AS (
  SELECT team_name, rank() OVER (ORDER BY avg_points DESC) AS r FROM (
    SELECT team_name, count(*) AS n, avg(calculated_points) AS avg_points
    FROM c GROUP BY team_name) WHERE n > 100
)
SELECT race_year, team_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM c WHERE team_name IN (SELECT team_name FROM ranked WHERE r <= 5)
GROUP BY race_year, team_name
