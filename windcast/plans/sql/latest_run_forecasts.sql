-- Newest run over the whole table, selected stations, serving wind power.
WITH f AS (
  SELECT DISTINCT stationid, forecast_timestamp, time_of_prediction,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
  WHERE time_of_prediction = (SELECT max(time_of_prediction) FROM forecast_values)
    AND stationid IN (SELECT stationid FROM german_stations)
)
SELECT stationid, forecast_timestamp,
  CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS INTEGER) AS lead,
  v AS ff,
  CASE WHEN v > 3 AND v < 32 THEN
    (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
       * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
  ELSE 0 END AS vw
FROM f
