-- Wins and distinct winners per decade and driver nationality.
SELECT CAST(race_year - race_year % 10 AS INTEGER) AS decade, driver_nationality,
       CAST(count(*) AS BIGINT) AS wins, CAST(count(DISTINCT driver_id) AS BIGINT) AS winners
FROM {{_race_results_state}} rr WHERE position = 1
GROUP BY 1, 2
