-- Station wind power series on a shared quarter-hour grid, inner gaps interpolated by row, at most 4 rows per gap.
WITH f AS (
  SELECT DISTINCT stationid, forecast_timestamp,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
), s AS (
  SELECT DISTINCT forecast_timestamp - INTERVAL 1 HOUR AS timestamp, stationid || '_vw' AS series, coalesce(CASE WHEN v > 3 AND v < 32 THEN
    (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
       * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
    ELSE 0 END, 0) AS vw FROM f
), g AS (
  SELECT unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 15 MINUTE)) AS timestamp FROM s
), grid AS (
  SELECT x.series, g.timestamp, s.vw FROM (SELECT DISTINCT series FROM s) x CROSS JOIN g
  LEFT JOIN s ON s.series = x.series AND s.timestamp = g.timestamp
), num AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY timestamp) AS pos FROM grid
), a AS (
  SELECT *,
    max(CASE WHEN vw IS NOT NULL THEN pos END) OVER (PARTITION BY series ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    min(CASE WHEN vw IS NOT NULL THEN pos END) OVER (PARTITION BY series ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM num
)
SELECT a.timestamp, a.series,
  CASE WHEN a.vw IS NOT NULL THEN a.vw
       WHEN a.pp IS NOT NULL AND a.np IS NOT NULL AND a.pos - a.pp <= 4
       THEN pv.vw + (nv.vw - pv.vw) * (a.pos - a.pp) / (a.np - a.pp) END AS vw
FROM a LEFT JOIN num pv ON pv.series = a.series AND pv.pos = a.pp
       LEFT JOIN num nv ON nv.series = a.series AND nv.pos = a.np
