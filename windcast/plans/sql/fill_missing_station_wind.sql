-- Next-hour wind power per selected station and hour; missing values come from the nearest station with one.
WITH f AS (
  SELECT DISTINCT stationid, forecast_timestamp, time_of_prediction,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
), ranked AS (
  SELECT stationid, forecast_timestamp,
    CASE WHEN v IS NULL THEN NULL WHEN v > 3 AND v < 32 THEN
      (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
         * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
      ELSE 0 END AS vw,
    row_number() OVER (PARTITION BY stationid, forecast_timestamp ORDER BY time_of_prediction DESC) AS r
  FROM f
), w AS (
  SELECT stationid, forecast_timestamp, vw FROM ranked WHERE r = 1 AND vw IS NOT NULL
), c AS (
  SELECT stationid, radians(lat) AS lon, radians(long) AS lat
  FROM station_coords WHERE NOT isnan(lat) AND NOT isnan(long)
), pairs AS (
  SELECT a.stationid, b.stationid AS source, round(2 * 6371 * asin(sqrt(least(1,
    sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS distance_km
  FROM c a JOIN c b ON a.stationid <> b.stationid
  WHERE a.stationid IN (SELECT stationid FROM german_stations)
), grid AS (
  SELECT s.stationid, t.forecast_timestamp, w.vw
  FROM (SELECT DISTINCT stationid FROM german_stations) s
  CROSS JOIN (SELECT DISTINCT forecast_timestamp FROM f) t
  LEFT JOIN w ON w.stationid = s.stationid AND w.forecast_timestamp = t.forecast_timestamp
), near AS (
  SELECT g.stationid, g.forecast_timestamp, w.vw, pairs.source, pairs.distance_km,
    row_number() OVER (PARTITION BY g.stationid, g.forecast_timestamp ORDER BY pairs.distance_km, pairs.source) AS r
  FROM grid g JOIN pairs ON pairs.stationid = g.stationid AND pairs.distance_km <= 200
  JOIN w ON w.stationid = pairs.source AND w.forecast_timestamp = g.forecast_timestamp
  WHERE g.vw IS NULL
)
SELECT g.stationid, g.forecast_timestamp, coalesce(g.vw, n.vw) AS vw,
  CASE WHEN g.vw IS NOT NULL THEN g.stationid ELSE n.source END AS source,
  CASE WHEN g.vw IS NOT NULL THEN 0.0 ELSE n.distance_km END::DOUBLE AS distance_km
FROM grid g LEFT JOIN near n ON n.r = 1 AND n.stationid = g.stationid AND n.forecast_timestamp = g.forecast_timestamp
