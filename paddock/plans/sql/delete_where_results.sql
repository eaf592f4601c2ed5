-- Results after all drops without those classified below tenth.
SELECT race_id, driver_id, result_id, position, points FROM {{_results_state}} r
WHERE position IS NULL OR position <= 10
