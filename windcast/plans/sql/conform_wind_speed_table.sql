-- Rows passing the typed table's limits; ff rounded half away from zero to two decimals.
WITH f AS (
  SELECT forecast_timestamp, time_of_prediction, stationid, CASE WHEN isnan(ff) THEN NULL ELSE ff END AS ff
  FROM forecast_values
)
SELECT forecast_timestamp AS forecasttime, time_of_prediction, stationid,
       CAST(round(CAST(CAST(ff AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(4, 2)) AS ff
FROM f
WHERE forecast_timestamp IS NOT NULL AND time_of_prediction IS NOT NULL AND stationid IS NOT NULL
  AND length(stationid) <= 5 AND (ff IS NULL OR abs(ff) < 99.995)
