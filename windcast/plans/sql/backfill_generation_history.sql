-- Every month of the source, leading blanks removed from text, repeats kept.
SELECT * REPLACE (
  ltrim(resolutioncode, ' ') AS resolutioncode, ltrim(areacode, ' ') AS areacode, ltrim(areatypecode, ' ') AS areatypecode, ltrim(areaname, ' ') AS areaname, ltrim(mapcode, ' ') AS mapcode, ltrim(productiontype, ' ') AS productiontype
)
FROM market_generation
