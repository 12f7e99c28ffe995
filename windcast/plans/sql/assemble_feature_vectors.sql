-- Per zone and labelled time: the label and the station values ordered by column name.
WITH gen AS (
  SELECT DISTINCT datetime AS ts, mapcode AS col, actualgenerationoutput AS v FROM market_generation
  WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
    AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
), rec AS (
  SELECT * FROM installed_capacity ORDER BY datum DESC LIMIT 3
), caps AS (
  SELECT datum AS ts, '50HzT' AS col, cap_50hzt AS v FROM rec UNION ALL
  SELECT datum, 'AMP', cap_amp FROM rec UNION ALL
  SELECT datum, 'TBW', cap_tbw FROM rec UNION ALL
  SELECT datum, 'TEN', cap_ten FROM rec
), top AS (
  SELECT col, max(v) AS m FROM caps GROUP BY col
), f AS (
  SELECT DISTINCT stationid, forecast_timestamp,
         CASE WHEN isnan(pppp) THEN NULL ELSE pppp END AS p,
         CASE WHEN isnan(ttt) THEN NULL ELSE ttt END AS t,
         CASE WHEN isnan(td) THEN NULL ELSE td END AS d,
         CASE WHEN isnan(ff) THEN NULL ELSE ff END AS v
  FROM forecast_values
  WHERE CAST(trunc((epoch(forecast_timestamp) - epoch(time_of_prediction)) / 3600.0) AS BIGINT) = 1
    AND stationid IN (SELECT stationid FROM german_stations)
), wx AS (
  SELECT DISTINCT forecast_timestamp - INTERVAL 1 HOUR AS ts, stationid || '_vw' AS col,
    coalesce(CASE WHEN v > 3 AND v < 32 THEN
      (p / (t * (287.058 / (1 - exp(17.5043 * d / (241.2 + d) - 17.5043 * t / (241.2 + t))
         * ((6.112 * exp(17.62 * (t - 273.15) / (243.12 + (t - 273.15)))) / p) * (1 - 287.058 / 461.523))))) / 2 * v * v * v
      ELSE 0 END, 0) AS v
  FROM f
), times AS (
  SELECT ts FROM gen UNION SELECT ts FROM caps
), pos AS (
  SELECT ts, row_number() OVER (ORDER BY ts) AS p FROM times
), cols AS (
  SELECT DISTINCT col, 0 AS kind FROM gen UNION ALL
  SELECT DISTINCT col, 1 FROM caps UNION ALL
  SELECT DISTINCT col, 2 FROM wx
), vals AS (
  SELECT col, ts, v FROM gen UNION ALL SELECT col, ts, v FROM caps UNION ALL SELECT col, ts, v FROM wx
), grid AS (
  SELECT c.col, c.kind, pos.ts, pos.p, vals.v
  FROM cols c CROSS JOIN pos LEFT JOIN vals ON vals.col = c.col AND vals.ts = pos.ts
), anchored AS (
  SELECT *,
    last_value(v IGNORE NULLS) OVER (PARTITION BY col ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried,
    max(CASE WHEN v IS NOT NULL THEN p END) OVER (PARTITION BY col ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    min(CASE WHEN v IS NOT NULL THEN p END) OVER (PARTITION BY col ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM grid
), filled AS (
  SELECT a.col, a.ts, a.p,
    CASE WHEN a.kind = 0 THEN a.carried
         WHEN a.kind = 1 THEN a.carried / top.m
         WHEN a.v IS NOT NULL THEN a.v
         WHEN a.pp IS NOT NULL AND a.np IS NOT NULL AND a.p - a.pp <= 4
         THEN pv.v + (nv.v - pv.v) * (a.p - a.pp) / (a.np - a.pp) END AS value
  FROM anchored a
  LEFT JOIN top ON top.col = a.col
  LEFT JOIN grid pv ON pv.col = a.col AND pv.p = a.pp
  LEFT JOIN grid nv ON nv.col = a.col AND nv.p = a.np
), counts AS (
  SELECT p, count(value) AS nn FROM filled GROUP BY p
), kept AS (
  SELECT p FROM counts WHERE nn >= (SELECT ceil(0.93 * count(*)) FROM cols)
), kept_final AS (
  SELECT p FROM kept WHERE p NOT IN (SELECT p FROM kept ORDER BY p DESC LIMIT 96)
), matrix AS (
  SELECT ts AS timestamp, col AS "column", round_even(value * 100, 0) / 100 AS value
  FROM filled WHERE p IN (SELECT p FROM kept_final)
)
, z AS (
  SELECT '50HzT' AS zone, 'DE_50HzT' AS mapcode UNION ALL SELECT 'AMP', 'DE_Amprion' UNION ALL
  SELECT 'TBW', 'DE_TransnetBW' UNION ALL SELECT 'TEN', 'DE_TenneT_GER'
), fv AS (
  SELECT timestamp, list(CASE WHEN isinf(value) THEN NULL ELSE value END ORDER BY "column") AS features
  FROM matrix WHERE suffix("column", '_vw') GROUP BY timestamp
)
SELECT z.zone, m.timestamp, m.value AS label, fv.features
FROM z JOIN matrix m ON m."column" = z.mapcode AND m.value IS NOT NULL JOIN fv ON fv.timestamp = m.timestamp
