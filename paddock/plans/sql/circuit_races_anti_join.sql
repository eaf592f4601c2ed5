-- Circuits below id 70 with (semi) or without (anti) a 2019 race.
WITH c AS (SELECT circuit_id, name AS circuit_name, location AS circuit_location, race_country AS circuit_race_country
           FROM {{_circuits_last}} x WHERE circuit_id < 70),
r AS (SELECT race_id, circuit_id AS race_circuit_id FROM {{_races_last}} y WHERE race_year = 2019)
SELECT c.* FROM c ANTI JOIN r ON c.circuit_id = r.race_circuit_id
