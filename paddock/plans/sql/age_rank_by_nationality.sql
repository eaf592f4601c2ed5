-- Youth rank within nationality.
SELECT driver_id, nationality, name, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_rank
FROM {{_drivers_last}} d
