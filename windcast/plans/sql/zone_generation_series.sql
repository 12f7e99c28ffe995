-- Quarter-hourly onshore wind generation per German control area.
SELECT DISTINCT datetime, mapcode, actualgenerationoutput
FROM market_generation
WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
  AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
