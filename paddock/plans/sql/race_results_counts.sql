-- Counts over 2019-2020 race results, and one driver's points and races.
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(race_name) AS BIGINT) AS race_name_count,
       CAST(count(DISTINCT race_name) AS BIGINT) AS distinct_race_names,
       sum(CAST(points AS DOUBLE)) FILTER (WHERE driver_name = 'Elio Marrovanti') AS driver_points,
       CAST(count(DISTINCT race_name) FILTER (WHERE driver_name = 'Elio Marrovanti') AS BIGINT) AS driver_races
FROM {{_race_results_state}} rr WHERE race_year IN (2019, 2020)
