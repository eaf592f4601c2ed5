-- Combined reference, name pieces, formatted and shifted birth dates.
SELECT driver_id, driver_ref || '-' || code AS new_driver_reference,
       string_split(name, ' ')[1] AS forename,
       CASE WHEN len(string_split(name, ' ')) >= 2 THEN string_split(name, ' ')[2] END AS surname,
       strftime(dob, '%d-%m-%Y') AS dob_text, CAST(dob + INTERVAL 1 DAY AS DATE) AS dob_next_day
FROM {{_drivers_last}} d
