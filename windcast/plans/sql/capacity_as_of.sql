-- Capacity in force per generation time and zone, from the three latest capacity records.
WITH rec AS (
  SELECT * FROM installed_capacity ORDER BY datum DESC LIMIT 3
), longrec AS (
  SELECT datum, '50HzT' AS zone, cap_50hzt AS v FROM rec UNION ALL
  SELECT datum, 'AMP', cap_amp FROM rec UNION ALL
  SELECT datum, 'TBW', cap_tbw FROM rec UNION ALL
  SELECT datum, 'TEN', cap_ten FROM rec
), top AS (
  SELECT zone, max(v) AS m FROM longrec GROUP BY zone
), times AS (
  SELECT DISTINCT datetime FROM market_generation
  WHERE CAST(datetime AS DATE) >= DATE '2018-01-01' AND resolutioncode = 'PT15M' AND mapcode LIKE 'DE_%'
    AND areatypecode = 'CTA' AND productiontype = 'Wind Onshore'
), pairs AS (
  SELECT t.datetime, z.zone,
         (SELECT l.v FROM longrec l WHERE l.zone = z.zone AND l.datum <= t.datetime AND l.v IS NOT NULL
          ORDER BY l.datum DESC LIMIT 1) AS capacity
  FROM times t, (SELECT DISTINCT zone FROM longrec) z
)
SELECT p.datetime, p.zone, p.capacity, p.capacity / top.m AS capacity_share
FROM pairs p JOIN top USING (zone)
