-- Sine and cosine of the stored direction (taken as radians) and both weighted by training wind power.
WITH f AS (
  SELECT DISTINCT stationid, forecast_timestamp,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v,
         CASE WHEN isnan(dd) THEN NULL ELSE dd END AS dd
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
), w AS (
  SELECT *, coalesce(CASE WHEN v > 3 AND v < 32 THEN
    (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
       * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
    ELSE 0 END, 0) AS vw
  FROM f
)
SELECT stationid, forecast_timestamp - INTERVAL 1 HOUR AS timestamp, sin(dd) AS sin_dd, cos(dd) AS cos_dd,
       sin(dd) * vw AS vw_sin, cos(dd) * vw AS vw_cos
FROM w
