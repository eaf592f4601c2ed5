-- Retaining from the last version keeps only its snapshot, as base rows.
SELECT CAST((SELECT count(DISTINCT batch_date) FROM driver_updates WHERE batch_date IS NOT NULL) AS INTEGER) AS version,
       driver_id, dob, forename, surname, created_date, updated_date, 'base' AS change_type
FROM {{merge_driver_days}} m
