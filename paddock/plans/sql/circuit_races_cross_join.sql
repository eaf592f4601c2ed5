-- Every circuit below id 70 with every 2019 race.
WITH c AS (SELECT circuit_id, name AS circuit_name, location AS circuit_location, race_country AS circuit_race_country
           FROM {{_circuits_last}} x WHERE circuit_id < 70),
r AS (SELECT race_id, circuit_id AS race_circuit_id, name AS race_name, round AS race_round
      FROM {{_races_last}} y WHERE race_year = 2019)
SELECT c.*, r.* FROM c CROSS JOIN r
