-- Share of starts not classified per team and season.
WITH r AS {{_results_state}}, ra AS {{_races_last}}
SELECT ra.race_year, r.constructor_id, CAST(count(*) AS BIGINT) AS starts,
       CAST(count(r.position) AS BIGINT) AS classified,
       1.0 - count(r.position) / count(*) AS dnf_rate
FROM r JOIN ra ON r.race_id = ra.race_id GROUP BY ra.race_year, r.constructor_id
