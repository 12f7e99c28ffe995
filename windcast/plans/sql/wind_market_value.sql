-- Energy, revenue and captured price of onshore wind per control area and month.
WITH g AS (
  SELECT ltrim(mapcode, ' ') AS mapcode, datetime, ltrim(areatypecode, ' ') AS areatypecode, ltrim(resolutioncode, ' ') AS resolutioncode,
    ltrim(productiontype, ' ') AS productiontype, actualgenerationoutput AS mw,
    row_number() OVER (PARTITION BY datetime, ltrim(resolutioncode, ' '), ltrim(areacode, ' '), ltrim(mapcode, ' '), ltrim(productiontype, ' ')
      ORDER BY updatetime DESC, actualgenerationoutput DESC NULLS LAST, actualconsumption DESC NULLS LAST) AS r
  FROM market_generation
), p AS (
  SELECT datetime, price, ltrim(mapcode, ' ') AS mapcode, ltrim(areatypecode, ' ') AS areatypecode, ltrim(resolutioncode, ' ') AS resolutioncode, currency,
    row_number() OVER (PARTITION BY datetime, ltrim(resolutioncode, ' '), ltrim(areacode, ' '), ltrim(mapcode, ' ')
      ORDER BY updatetime DESC, price DESC NULLS LAST) AS r
  FROM market_prices
), hourly AS (
  SELECT datetime, price FROM p
  WHERE r = 1 AND mapcode = 'DE_LU' AND areatypecode = 'BZN' AND resolutioncode = 'PT60M' AND currency = 'EUR' AND price IS NOT NULL
), base AS (
  SELECT year(datetime) AS y, month(datetime) AS m, avg(price) AS base_price FROM hourly GROUP BY ALL
), earned AS (
  SELECT g.mapcode, year(g.datetime) AS y, month(g.datetime) AS m, sum(mw / 4) AS energy_mwh, sum(mw / 4 * price) AS revenue_eur
  FROM g JOIN hourly h ON h.datetime = date_trunc('hour', g.datetime)
  WHERE g.r = 1 AND mw IS NOT NULL AND g.datetime >= DATE '2018-01-01' AND g.resolutioncode = 'PT15M' AND g.mapcode LIKE 'DE_%'
    AND g.areatypecode = 'CTA' AND g.productiontype = 'Wind Onshore'
  GROUP BY ALL
)
SELECT mapcode, CAST(y AS INT) AS year, CAST(m AS INT) AS month, energy_mwh, revenue_eur, revenue_eur / nullif(energy_mwh, 0) AS capture_price,
  base_price, revenue_eur / nullif(energy_mwh, 0) / nullif(base_price, 0) AS value_factor
FROM earned JOIN base USING (y, m)
