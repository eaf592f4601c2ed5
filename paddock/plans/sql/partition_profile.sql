-- Stored races of the last drop, counted per season.
SELECT race_year, CAST(count(*) AS BIGINT) AS row_count FROM {{_races_last}} r GROUP BY race_year
