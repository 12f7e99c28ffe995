-- Longer leads against the next-hour forecast of the same station and time.
WITH f AS (
  SELECT DISTINCT time_of_prediction, stationid, forecast_timestamp, pppp AS p, ttt AS t, td AS d, ff AS v,
    CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) AS lead
  FROM forecast_values
  WHERE NOT isnan(pppp) AND NOT isnan(ttt) AND NOT isnan(td) AND NOT isnan(ff)
), w AS (
  SELECT *, CASE WHEN v > 3 AND v < 32 THEN
    (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
       * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
    ELSE 0 END AS vw
  FROM f
)
SELECT CAST(b.lead AS INT) AS lead, count(*) AS n, avg(b.v - a.v) AS ff_bias, avg(abs(b.v - a.v)) AS ff_mae,
  sqrt(avg((b.v - a.v) * (b.v - a.v))) AS ff_rmse, avg(abs(b.vw - a.vw)) AS vw_mae
FROM w a JOIN w b USING (stationid, forecast_timestamp)
WHERE a.lead = 1 AND b.lead > 1
GROUP BY b.lead
