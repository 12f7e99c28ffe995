-- Quarter-hourly day-ahead onshore wind forecast per German control area.
SELECT DISTINCT datetime, mapcode, aggregatedgenerationforecast
FROM market_wind_solar
WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
  AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
