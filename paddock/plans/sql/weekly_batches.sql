-- Races per weekly batch (weeks from Sunday 2021-03-14), named by the week's end.
WITH r AS (SELECT raceId, date FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY file_date DESC) AS rn FROM races) WHERE rn = 1 AND date IS NOT NULL),
placed AS (SELECT raceId, CAST(DATE '2021-03-14' + INTERVAL (CAST((floor(datediff('day', DATE '2021-03-14', date) / 7) + 1) * 7 AS INTEGER)) DAY AS DATE) AS batch_date FROM r),
pairs AS (SELECT raceId, count(*) AS n FROM (SELECT DISTINCT raceId, driverId FROM results WHERE driverId IS NOT NULL) GROUP BY raceId)
SELECT batch_date, CAST(count(*) AS BIGINT) AS race_count, CAST(coalesce(sum(pairs.n), 0) AS BIGINT) AS result_count
FROM placed LEFT JOIN pairs USING (raceId) GROUP BY batch_date
