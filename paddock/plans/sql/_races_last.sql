-- Races as loaded from their last drop.
SELECT DISTINCT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       date AS race_day
FROM races WHERE file_date = (SELECT max(file_date) FROM races)
