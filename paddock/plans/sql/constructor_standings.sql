-- Constructor standings after all drops.
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
  FROM {{_race_results_state}} rr
  GROUP BY race_year, team
)
