-- Head-to-head of teammates: races together and who finished ahead.
WITH r AS (SELECT x.*, ra.race_year FROM {{_results_state}} x JOIN {{_races_last}} ra ON x.race_id = ra.race_id
           WHERE x.driver_id IS NOT NULL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       CAST(count(DISTINCT a.race_id) AS BIGINT) AS races_together,
       CAST(count(*) FILTER (WHERE a.position_order < b.position_order) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE b.position_order < a.position_order) AS BIGINT) AS b_ahead
FROM r a JOIN r b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY 1, 2, 3, 4
