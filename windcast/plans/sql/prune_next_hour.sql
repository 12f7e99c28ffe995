-- Older runs keep next-hour rows (hour part 1, day part at most 0); the newest run and null leads stay.
WITH f AS (
  SELECT *, CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) AS h
  FROM forecast_values
)
SELECT * EXCLUDE (h) FROM f
WHERE time_of_prediction = (SELECT max(time_of_prediction) FROM forecast_values)
   OR NOT coalesce((h - 24 * trunc(h / 24)) <> 1 OR trunc(h / 24) > 0, false)
