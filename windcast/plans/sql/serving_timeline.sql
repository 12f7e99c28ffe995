-- Next-hour history after 2020-05-10 plus the whole newest run, serving wind power, repeats kept.
WITH f AS (
  SELECT forecast_timestamp, time_of_prediction, stationid,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
), w AS (
  SELECT forecast_timestamp, time_of_prediction, stationid,
    CASE WHEN v > 3 AND v < 32 THEN
      (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
         * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
    ELSE 0 END AS vw
  FROM f
), newest AS (
  SELECT * FROM w WHERE time_of_prediction = (SELECT max(time_of_prediction) FROM forecast_values)
)
SELECT forecast_timestamp, time_of_prediction, stationid, vw FROM w
WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
  AND forecast_timestamp > TIMESTAMP '2020-05-10 00:00:00'
  AND stationid IN (SELECT stationid FROM german_stations)
UNION ALL
SELECT n.forecast_timestamp, n.time_of_prediction, g.stationid, coalesce(n.vw, CASE WHEN n.stationid IS NULL THEN 0 END) AS vw
FROM german_stations g LEFT JOIN newest n ON n.stationid = g.stationid
