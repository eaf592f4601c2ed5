-- Results of each team in 2010 to 2020 per type of circuit, beside its overall mean.
WITH t AS (SELECT DISTINCT circuitId AS circuit_id, nullif(circuitType, '\N') AS circuit_type
           FROM circuit_types WHERE file_date = (SELECT max(file_date) FROM circuit_types)),
c AS (SELECT r.constructor_id, t.circuit_type, r.position, r.points
      FROM {{_results_state}} r JOIN {{_races_last}} ra USING (race_id) LEFT JOIN t USING (circuit_id)
      WHERE ra.race_year BETWEEN 2010 AND 2020),
o AS (SELECT constructor_id, avg(points) AS team_mean_points FROM c GROUP BY ALL)
SELECT c.constructor_id, c.circuit_type, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, avg(points) AS mean_points,
       any_value(o.team_mean_points) AS team_mean_points
FROM c JOIN o ON c.constructor_id IS NOT DISTINCT FROM o.constructor_id GROUP BY c.constructor_id, c.circuit_type
