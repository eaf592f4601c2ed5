-- All-time team ranking by average top-ten score, more than 100 top-ten finishes.
SELECT team_name, total_races, total_points, avg_points,
       CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank
FROM (
  SELECT team_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(calculated_points) AS BIGINT) AS total_points,
         avg(calculated_points) AS avg_points
  FROM {{_calculated_state}} c GROUP BY team_name
) WHERE total_races > 100
