-- Seasons touched by the last results drop.
SELECT DISTINCT race_year FROM {{_race_results_state}} rr WHERE file_date = (SELECT max(file_date) FROM results)
