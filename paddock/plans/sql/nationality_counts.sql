-- Nationalities with more than 100 drivers.
SELECT nationality, CAST(count(*) AS BIGINT) AS driver_count FROM {{_drivers_last}} d
GROUP BY nationality HAVING count(*) > 100
