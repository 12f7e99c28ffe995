-- Error statistics of the day-ahead onshore wind forecast against actual generation.
WITH a AS (
  SELECT DISTINCT datetime, mapcode, actualgenerationoutput AS actual FROM market_generation
  WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
    AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
), f AS (
  SELECT DISTINCT datetime, mapcode, aggregatedgenerationforecast AS fc FROM market_wind_solar
  WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
    AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
)
SELECT mapcode, count(*) AS n, avg(abs(fc - actual)) AS mae, avg((fc - actual) * (fc - actual)) AS mse,
       avg(fc - actual) AS bias
FROM a JOIN f USING (datetime, mapcode)
WHERE actual IS NOT NULL AND fc IS NOT NULL
GROUP BY mapcode
