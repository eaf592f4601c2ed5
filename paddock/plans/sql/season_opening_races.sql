-- Races of 2019 up to round 5.
SELECT race_id, race_year, round, circuit_id, name, race_timestamp FROM {{_races_last}} r
WHERE race_year = 2019 AND round <= 5
