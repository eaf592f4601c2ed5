-- Drivers as loaded from their last drop.
SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
       name.forename || ' ' || name.surname AS name, dob, nationality, file_date
FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)
