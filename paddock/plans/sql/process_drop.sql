-- Row counts of every stored table after processing all drops in order.
SELECT 'circuits' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {{_circuits_last}} a
UNION ALL SELECT 'races', count(*) FROM {{_races_last}} b
UNION ALL SELECT 'constructors', count(*) FROM {{_constructors_last}} c
UNION ALL SELECT 'drivers', count(*) FROM {{_drivers_last}} d
UNION ALL SELECT 'results', count(*) FROM {{_results_state}} e
UNION ALL SELECT 'pit_stops', count(*) FROM {{_pit_stops_state}} f
UNION ALL SELECT 'lap_times', count(*) FROM {{_lap_times_state}} g
UNION ALL SELECT 'qualifying', count(*) FROM {{_qualifying_state}} h
UNION ALL SELECT 'race_results', count(*) FROM {{_race_results_state}} i
UNION ALL SELECT 'driver_standings', count(*) FROM {{driver_standings}} j
UNION ALL SELECT 'constructor_standings', count(*) FROM {{constructor_standings}} k
UNION ALL SELECT 'calculated_race_results', count(*) FROM {{_calculated_state}} l
