-- Drivers born on the latest date of birth.
WITH d AS {{_drivers_last}}
SELECT driver_id, name, dob FROM d WHERE dob = (SELECT max(dob) FROM d)
