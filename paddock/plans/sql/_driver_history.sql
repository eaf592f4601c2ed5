-- Change history of merging the driver feed batch by batch: per batch,
-- exact repeats once and conflicting ids held back; a driver's first clean
-- batch inserts it, later ones update it.
WITH u AS (SELECT DISTINCT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname, batch_date
           FROM driver_updates),
v AS (SELECT batch_date, CAST(row_number() OVER (ORDER BY batch_date) AS INTEGER) AS version
      FROM (SELECT DISTINCT batch_date FROM driver_updates WHERE batch_date IS NOT NULL)),
clean AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY driver_id, batch_date) AS n FROM u) WHERE n = 1)
SELECT v.version, c.driver_id, c.dob, c.forename, c.surname,
       min(c.batch_date) OVER (PARTITION BY c.driver_id) AS created_date,
       CASE WHEN row_number() OVER (PARTITION BY c.driver_id ORDER BY v.version) = 1 THEN NULL ELSE c.batch_date END AS updated_date,
       CASE WHEN row_number() OVER (PARTITION BY c.driver_id ORDER BY v.version) = 1 THEN 'insert' ELSE 'update' END AS change_type
FROM clean c JOIN v USING (batch_date)
