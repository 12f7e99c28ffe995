-- Per hour, mean sine and cosine of direction (radians as stored) over stations with a direction.
WITH f AS (
  SELECT DISTINCT stationid, forecast_timestamp, CASE WHEN isnan(dd) THEN NULL ELSE dd END AS dd
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
)
SELECT forecast_timestamp - INTERVAL 1 HOUR AS timestamp, count(*) AS n, avg(sin(dd)) AS mean_sin, avg(cos(dd)) AS mean_cos
FROM f WHERE dd IS NOT NULL
GROUP BY forecast_timestamp
