-- Stored results lacking a race, circuit, driver or team reference.
WITH r AS {{_results_state}}, ra AS {{_races_last}}, ci AS {{_circuits_last}}, dr AS {{_drivers_last}}, co AS {{_constructors_last}},
f AS (
  SELECT r.race_id, r.driver_id, ra.race_id IS NULL AS missing_race,
         ra.race_id IS NOT NULL AND ci.circuit_id IS NULL AS missing_circuit,
         dr.driver_id IS NULL AS missing_driver, co.constructor_id IS NULL AS missing_constructor
  FROM r LEFT JOIN ra ON r.race_id = ra.race_id LEFT JOIN ci ON ra.circuit_id = ci.circuit_id
  LEFT JOIN dr ON r.driver_id = dr.driver_id LEFT JOIN co ON r.constructor_id = co.constructor_id)
SELECT * FROM f WHERE missing_race OR missing_circuit OR missing_driver OR missing_constructor
