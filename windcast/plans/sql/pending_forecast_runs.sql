-- Run hours 3 to 11 hours before 2020-05-30 07:10 with no stored row, and whether an archive waits.
WITH c AS (
  SELECT date_trunc('hour', TIMESTAMP '2020-05-30 07:10:00' - i * INTERVAL 1 HOUR) AS time_of_prediction
  FROM range(3, 12) r(i)
), m AS (
  SELECT * FROM c WHERE time_of_prediction NOT IN (SELECT time_of_prediction FROM forecast_values)
)
SELECT time_of_prediction, 'MOSMIX_S_' || strftime(time_of_prediction, '%Y%m%d%H') || '_240.kmz' AS file_name,
       ('MOSMIX_S_' || strftime(time_of_prediction, '%Y%m%d%H') || '_240.kmz') IN (SELECT file_name FROM landing_placemarks) AS available
FROM m
