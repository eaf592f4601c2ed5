-- Team ranking by average top-ten score within 2010-2020 (more than 100) and 2001-2010 (more than 10).
WITH c AS {{_calculated_state}},
eras AS (SELECT * FROM (VALUES (2010, 2020, 100), (2001, 2010, 10)) t(era_start, era_end, min_races)),
agg AS (
  SELECT e.era_start, e.era_end, c.team_name, CAST(count(*) AS BIGINT) AS total_races,
         CAST(sum(c.calculated_points) AS BIGINT) AS total_points,
         avg(c.calculated_points) AS avg_points, any_value(e.min_races) AS min_races
  FROM c JOIN eras e ON c.race_year BETWEEN e.era_start AND e.era_end
  GROUP BY e.era_start, e.era_end, c.team_name
)
SELECT CAST(era_start AS INTEGER) AS era_start, CAST(era_end AS INTEGER) AS era_end,
       team_name, total_races, total_points, avg_points,
       CAST(rank() OVER (PARTITION BY era_start, era_end ORDER BY avg_points DESC) AS INTEGER) AS team_rank
FROM agg WHERE total_races > min_races
