-- The three quarter hours between hourly directions filled along the shorter arc, per station.
WITH s AS (
  SELECT DISTINCT forecast_timestamp - INTERVAL 1 HOUR AS timestamp, stationid || '_dd' AS series,
         CASE WHEN isnan(dd) THEN NULL ELSE dd END AS dd
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
), g AS (
  SELECT unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 15 MINUTE)) AS timestamp FROM s
), grid AS (
  SELECT x.series, g.timestamp, s.dd FROM (SELECT DISTINCT series FROM s) x CROSS JOIN g
  LEFT JOIN s ON s.series = x.series AND s.timestamp = g.timestamp
), num AS (
  SELECT *, row_number() OVER (PARTITION BY series ORDER BY timestamp) - 1 AS pos FROM grid
), j AS (
  SELECT n.*, n.pos % 4 AS k, a.dd AS a, b.dd AS b
  FROM num n
  LEFT JOIN num a ON a.series = n.series AND a.pos = n.pos - n.pos % 4
  LEFT JOIN num b ON b.series = n.series AND b.pos = n.pos - n.pos % 4 + 4
)
SELECT timestamp, series,
  CASE WHEN k > 0 AND a IS NOT NULL AND b IS NOT NULL
       THEN a - k * ((((((a - b) % 360) + 360) % 360 + 540) % 360) - 180) / 4
       ELSE dd END AS dd
FROM j
