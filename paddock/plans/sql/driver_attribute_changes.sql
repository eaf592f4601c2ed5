-- Drivers whose raw attributes changed between consecutive drops.
WITH d AS (SELECT DISTINCT * FROM drivers),
drops AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous_file_date
          FROM (SELECT DISTINCT file_date FROM drivers WHERE file_date IS NOT NULL)),
x AS (
  SELECT c.driverId AS driver_id, c.file_date, dr.previous_file_date,
    list_filter([
      CASE WHEN c.code IS DISTINCT FROM p.code THEN 'code' END,
      CASE WHEN c.dob IS DISTINCT FROM p.dob THEN 'dob' END,
      CASE WHEN c.driverRef IS DISTINCT FROM p.driverRef THEN 'driverRef' END,
      CASE WHEN c.name IS DISTINCT FROM p.name THEN 'name' END,
      CASE WHEN c.nationality IS DISTINCT FROM p.nationality THEN 'nationality' END,
      CASE WHEN c.number IS DISTINCT FROM p.number THEN 'number' END,
      CASE WHEN c.url IS DISTINCT FROM p.url THEN 'url' END
    ], lambda v: v IS NOT NULL) AS changed_columns
  FROM d c JOIN drops dr ON c.file_date = dr.file_date
  JOIN d p ON p.driverId = c.driverId AND p.file_date = dr.previous_file_date)
SELECT * FROM x WHERE len(changed_columns) > 0
