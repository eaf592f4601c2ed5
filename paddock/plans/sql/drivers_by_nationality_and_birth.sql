-- Drivers of one nationality born from 1990, or of a second nationality.
SELECT driver_id, name, nationality, dob AS birth_date FROM {{_drivers_last}} d
WHERE (nationality = 'Arvenian' AND dob >= DATE '1990-01-01') OR nationality = 'Corvanese'
