-- Training (missing gives 0) and serving (missing inputs give null) usable wind power.
WITH f AS (
  SELECT DISTINCT time_of_prediction, stationid, forecast_timestamp,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
), w AS (
  SELECT *, CASE WHEN v > 3 AND v < 32 THEN
    (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
       * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
    ELSE 0 END AS vw_serve
  FROM f
)
SELECT time_of_prediction, stationid, forecast_timestamp, coalesce(vw_serve, 0) AS vw_train, vw_serve FROM w
