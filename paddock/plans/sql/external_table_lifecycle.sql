-- Race results after all drops, as read back through a re-registered location.
SELECT race_id, driver_id, race_year, driver_name, team, points, position FROM {{_race_results_state}} rr
