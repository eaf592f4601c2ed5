-- Circuits as loaded from their last drop.
SELECT DISTINCT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location,
       country AS race_country
FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)
