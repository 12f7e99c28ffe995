-- Each German area's last known generation carried forward over all common times.
WITH s AS (
  SELECT DISTINCT datetime, mapcode, actualgenerationoutput AS v FROM market_generation
  WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
    AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
), grid AS (
  SELECT m.mapcode, t.datetime, s.v
  FROM (SELECT DISTINCT mapcode FROM s) m CROSS JOIN (SELECT DISTINCT datetime FROM s) t
  LEFT JOIN s ON s.mapcode = m.mapcode AND s.datetime = t.datetime
)
SELECT datetime, mapcode,
  last_value(v IGNORE NULLS) OVER (PARTITION BY mapcode ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM grid
