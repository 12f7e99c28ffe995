-- Compass sector of the direction and one indicator per sector.
WITH f AS (
  SELECT DISTINCT stationid, forecast_timestamp, CASE WHEN isnan(dd) THEN NULL ELSE dd END AS dd
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
), s AS (
  SELECT stationid, forecast_timestamp - INTERVAL 1 HOUR AS timestamp,
         CAST(floor((((dd + 45) % 360 + 360) % 360) / 90) AS INTEGER) AS sector
  FROM f
)
SELECT stationid, timestamp, sector,
  CAST(coalesce(sector = 0, false) AS INTEGER) AS north, CAST(coalesce(sector = 1, false) AS INTEGER) AS east,
  CAST(coalesce(sector = 2, false) AS INTEGER) AS south, CAST(coalesce(sector = 3, false) AS INTEGER) AS west
FROM s
