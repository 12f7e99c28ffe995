-- Physics per distinct forecast key, all stations and leads, in stored units.
WITH f AS (
  SELECT DISTINCT time_of_prediction, stationid, forecast_timestamp,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
), e AS (
  SELECT *, 6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15))) AS e,
         exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t)) AS phi
  FROM f
), r AS (
  SELECT *, 287.058 / (1 - phi * (e / p) * (1 - 287.058 / 461.523)) AS rf FROM e
)
SELECT time_of_prediction, stationid, forecast_timestamp, e, phi, rf,
       p / (t * rf) AS rho, (p / (t * rf)) / 2 * v * v * v AS vw_raw
FROM r
