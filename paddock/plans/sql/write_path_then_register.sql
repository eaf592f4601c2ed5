-- Results after all drops, as read back through the registered name.
SELECT race_id, driver_id, result_id, position, points, file_date FROM {{_results_state}} r
