-- Whole hours between the first and last stored run without a stored run.
WITH h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(time_of_prediction)), max(time_of_prediction), INTERVAL 1 HOUR)) AS time_of_prediction
  FROM forecast_values
), m AS (
  SELECT * FROM h WHERE time_of_prediction NOT IN (SELECT time_of_prediction FROM forecast_values)
)
SELECT time_of_prediction, 'MOSMIX_S_' || strftime(time_of_prediction, '%Y%m%d%H') || '_240.kmz' AS file_name,
       ('MOSMIX_S_' || strftime(time_of_prediction, '%Y%m%d%H') || '_240.kmz') IN (SELECT file_name FROM landing_placemarks) AS available
FROM m
