-- Driver target after merging every batch.
SELECT driver_id, dob, forename, surname, created_date, updated_date FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY version DESC) AS rn FROM {{_driver_history}} h
) WHERE rn = 1
