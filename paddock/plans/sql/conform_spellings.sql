-- Names of the last drop that differ from the usual spelling among their variants.
WITH v AS (
  SELECT 'n' AS voc, 'drivers' AS entity, 'nationality' AS column_name, nationality AS old_value FROM {{_drivers_last}}
  UNION ALL SELECT 'n', 'constructors', 'nationality', nationality FROM
    (SELECT DISTINCT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors))
  UNION ALL SELECT 'c', 'circuits', 'race_country', race_country FROM {{_circuits_last}}
  UNION ALL SELECT 'l', 'circuits', 'location', location FROM {{_circuits_last}}
  UNION ALL SELECT 'm', 'circuits', 'name', name FROM {{_circuits_last}}),
t AS (SELECT *, trim(regexp_replace(old_value, '[\x{9}-\x{D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS tidy
      FROM v WHERE old_value <> '\N'),
n AS (SELECT voc, tidy, count(*) AS held FROM t WHERE tidy <> '' GROUP BY ALL),
u AS (SELECT voc, lower(tidy) AS folded, tidy AS new_value FROM n
      QUALIFY row_number() OVER (PARTITION BY voc, lower(tidy) ORDER BY held DESC, tidy) = 1)
SELECT entity, column_name, old_value, new_value, count(*) AS row_count
FROM t JOIN u ON t.voc = u.voc AND lower(t.tidy) = u.folded WHERE old_value <> new_value GROUP BY ALL
