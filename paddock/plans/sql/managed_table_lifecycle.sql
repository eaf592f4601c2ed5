-- Drivers of the last drop, as saved and read back.
SELECT driver_id, driver_ref, number, code, name, dob, nationality, file_date FROM {{_drivers_last}} d
