-- Lead-1 rows of the selected stations; exact repeats once; NaN as null.
WITH f AS (
  SELECT forecast_timestamp, time_of_prediction, stationid,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS pppp,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS ttt,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS td,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS ff,
         CASE WHEN isnan(dd) THEN NULL ELSE dd END AS dd
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
)
SELECT DISTINCT * FROM f
