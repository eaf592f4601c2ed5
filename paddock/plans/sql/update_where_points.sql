-- Results after all drops with top-ten points rewritten as 11 minus position.
SELECT race_id, driver_id, result_id, position,
       CASE WHEN position BETWEEN 1 AND 10 THEN CAST(11 - position AS FLOAT) ELSE points END AS points
FROM {{_results_state}} r
