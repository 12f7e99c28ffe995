-- Serving matrix before scaling: first value per quarter hour on a shared grid, inner gaps of at most 7 rows interpolated, rest 0.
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
, tl AS (
SELECT forecast_timestamp, time_of_prediction, stationid, vw FROM w
WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
  AND forecast_timestamp > TIMESTAMP '2020-05-10 00:00:00'
  AND stationid IN (SELECT stationid FROM german_stations)
UNION ALL
SELECT n.forecast_timestamp, n.time_of_prediction, g.stationid, coalesce(n.vw, CASE WHEN n.stationid IS NULL THEN 0 END) AS vw
FROM german_stations g LEFT JOIN newest n ON n.stationid = g.stationid
), per_time AS (
  SELECT stationid, forecast_timestamp, avg(vw) AS vw FROM tl WHERE forecast_timestamp IS NOT NULL
  GROUP BY stationid, forecast_timestamp
), b AS (
  SELECT stationid, time_bucket(INTERVAL 15 MINUTE, forecast_timestamp) AS bucket,
         arg_min(vw, forecast_timestamp) FILTER (WHERE vw IS NOT NULL) AS vw
  FROM per_time GROUP BY stationid, bucket
), g AS (
  SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 15 MINUTE)) AS bucket FROM b
), grid AS (
  SELECT s.stationid, g.bucket, b.vw FROM (SELECT DISTINCT stationid FROM tl) s CROSS JOIN g
  LEFT JOIN b ON b.stationid = s.stationid AND b.bucket = g.bucket
), num AS (
  SELECT *, row_number() OVER (PARTITION BY stationid ORDER BY bucket) AS pos FROM grid
), a AS (
  SELECT *,
    max(CASE WHEN vw IS NOT NULL THEN pos END) OVER (PARTITION BY stationid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    min(CASE WHEN vw IS NOT NULL THEN pos END) OVER (PARTITION BY stationid ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM num
)
SELECT a.bucket, a.stationid || '_vw' AS series,
  coalesce(CASE WHEN a.vw IS NOT NULL THEN a.vw
       WHEN a.pp IS NOT NULL AND a.np IS NOT NULL AND a.pos - a.pp <= 7
       THEN pv.vw + (nv.vw - pv.vw) * (a.pos - a.pp) / (a.np - a.pp) END, 0) AS vw
FROM a LEFT JOIN num pv ON pv.stationid = a.stationid AND pv.pos = a.pp
       LEFT JOIN num nv ON nv.stationid = a.stationid AND nv.pos = a.np
