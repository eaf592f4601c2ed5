-- Points and distinct races per season and driver for 2019 and 2020, ranked by points.
SELECT race_year, driver_name, total_points, number_of_races,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT race_year, driver_name, sum(CAST(points AS DOUBLE)) AS total_points,
         CAST(count(DISTINCT race_name) AS BIGINT) AS number_of_races
  FROM {{_race_results_state}} rr WHERE race_year IN (2019, 2020)
  GROUP BY race_year, driver_name
)
