-- Reporting month of run date 2020-05-02 is 2020-04: its rows, leading blanks removed from text.
SELECT * REPLACE (
  ltrim(resolutioncode, ' ') AS resolutioncode, ltrim(areacode, ' ') AS areacode, ltrim(areatypecode, ' ') AS areatypecode, ltrim(areaname, ' ') AS areaname, ltrim(mapcode, ' ') AS mapcode, ltrim(productiontype, ' ') AS productiontype
)
FROM market_wind_solar WHERE year = 2020 AND month = 4
