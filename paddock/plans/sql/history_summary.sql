-- One line per merge version.
WITH h AS {{_driver_history}},
v AS (SELECT batch_date, CAST(row_number() OVER (ORDER BY batch_date) AS INTEGER) AS version
      FROM (SELECT DISTINCT batch_date FROM driver_updates WHERE batch_date IS NOT NULL)),
u AS (SELECT DISTINCT driverId AS driver_id, dob, name.forename AS forename, name.surname AS surname, batch_date FROM driver_updates),
held AS (SELECT batch_date, count(*) AS q FROM (SELECT *, count(*) OVER (PARTITION BY driver_id, batch_date) AS n FROM u) WHERE n > 1 GROUP BY batch_date),
c AS (SELECT version, count(*) FILTER (WHERE change_type = 'insert') AS ins, count(*) FILTER (WHERE change_type = 'update') AS upd FROM h GROUP BY version)
SELECT v.version, CAST(v.batch_date AS TIMESTAMP) AS committed_at,
       CAST(coalesce(c.ins, 0) AS BIGINT) AS rows_inserted, CAST(coalesce(c.upd, 0) AS BIGINT) AS rows_updated,
       CAST(0 AS BIGINT) AS rows_deleted, CAST(coalesce(held.q, 0) AS BIGINT) AS rows_quarantined,
       CAST(sum(coalesce(c.ins, 0)) OVER (ORDER BY v.version) AS BIGINT) AS total_rows
FROM v LEFT JOIN c USING (version) LEFT JOIN held USING (batch_date)
