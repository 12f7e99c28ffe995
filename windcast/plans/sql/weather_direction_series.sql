-- Next-hour wind direction per selected station, one hour back.
SELECT DISTINCT forecast_timestamp - INTERVAL 1 HOUR AS timestamp, stationid || '_dd' AS series,
       CASE WHEN isnan(dd) THEN NULL ELSE dd END AS dd
FROM forecast_values
WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
  AND stationid IN (SELECT stationid FROM german_stations)
