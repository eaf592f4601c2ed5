-- Per circuit: races held, distinct winners and the most frequent winner.
WITH w AS (SELECT ra.circuit_id, r.race_id, r.driver_id FROM {{_results_state}} r JOIN {{_races_last}} ra ON r.race_id = ra.race_id
           WHERE r.position = 1 AND r.driver_id IS NOT NULL),
per AS (SELECT circuit_id, driver_id, count(*) AS n FROM w GROUP BY 1, 2),
top AS (SELECT circuit_id, driver_id, n FROM (
          SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY n DESC, driver_id) AS rn FROM per) WHERE rn = 1)
SELECT w.circuit_id, CAST(count(DISTINCT w.race_id) AS BIGINT) AS races_held,
       CAST(count(DISTINCT w.driver_id) AS BIGINT) AS distinct_winners,
       any_value(top.driver_id) AS top_winner_id, CAST(any_value(top.n) AS BIGINT) AS top_winner_wins
FROM w JOIN top ON w.circuit_id = top.circuit_id GROUP BY w.circuit_id
