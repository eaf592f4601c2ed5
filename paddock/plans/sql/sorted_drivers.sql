-- Drivers numbered by nationality, youngest first, then id.
SELECT driver_id, name, nationality, dob,
       CAST(row_number() OVER (ORDER BY nationality ASC NULLS FIRST, dob DESC NULLS LAST, driver_id) AS BIGINT) AS ordinal
FROM {{_drivers_last}} d
